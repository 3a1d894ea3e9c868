"""Test cross-parsing and the language identification built on it."""

from statistics import fmean

import pytest
from hypothesis import given
from hypothesis import strategies as st

from lotline.llm.language_id import (
    LanguageModel,
    identify_languages,
    filter_by_language,
)
from lotline.llm.queries import document_languages
from lotline.llm.suffix_automaton import CHUNK_BYTES, CrossParser
from tests.llm.texts import (
    TEXTS_SCHEMA,
    prose,
    read_parquet_rows,
    with_conflicting_columns,
)
from tests.support import to_multiset, table

LABELLED_SCHEMA = "text string, lang string"

# Syllables for three synthetic languages.
SYLLABLES = {
    "aa": ["ka", "lo", "mi", "na"],
    "bb": ["grz", "ybe", "wsk"],
    "cc": ["же", "ло", "ны"],
}


def brute_force_phrase_counts(reference, text):
    phrase_count = 0
    for chunk in (
        text[start : start + CHUNK_BYTES] for start in range(0, len(text), CHUNK_BYTES)
    ):
        while chunk:
            length = 1
            while length < len(chunk) and chunk[: length + 1] in reference:
                length += 1
            phrase_count = phrase_count + 1
            chunk = chunk[length:]
    return phrase_count


@given(
    st.text("abé ", max_size=60), st.lists(st.text("abéz ", max_size=40), min_size=1)
)
def test_automaton_finds_longest_matches(reference, texts):
    texts = [text.encode() for text in [*texts, texts[0] * 40]]
    expected = [brute_force_phrase_counts(reference.encode(), text) for text in texts]
    assert CrossParser(reference.encode()).count_phrases(texts).tolist() == expected


def test_accuracy_on_held_out_documents(spark, corpus):
    true_labels = {
        row["doc_id"]: row["lang"] for row in read_parquet_rows(corpus, "documents")
    }
    predictions = document_languages(spark, corpus).collect()
    assert sorted(row.doc_id for row in predictions) == sorted(true_labels)
    assert (
        fmean(
            row.lang_pred == true_labels[row.doc_id]
            for row in predictions
            if row.held_out
        )
        > 0.98
    )
    assert all(0 <= row.score <= 1 for row in predictions)


@pytest.fixture(scope="module")
def model(spark):
    doc_counts = {"aa": 200, "bb": 2, "cc": 20}
    rows = [
        (prose(n, 40, SYLLABLES[lang]), lang)
        for lang in doc_counts
        for n in range(doc_counts[lang])
    ]
    edge_case_rows = [(None, "dd"), ("12 !", "ee"), ("unlabelled", None), rows[0]]
    fitted = LanguageModel.fit(table(spark, LABELLED_SCHEMA, rows + edge_case_rows))
    assert fitted == LanguageModel.fit(table(spark, LABELLED_SCHEMA, reversed(rows)))
    return fitted


def test_prediction_uses_full_text_regardless_of_reference_size(spark, model):
    texts = {
        lang: prose("new", 12, syllables).upper()
        for lang, syllables in SYLLABLES.items()
    }
    mixed_text = (
        f"{prose(1, 20_000, SYLLABLES['aa'])} {prose(2, 300_000, SYLLABLES['bb'])}"
    )
    cases = [
        *texts.items(),
        ("bb", mixed_text),
        ("und", None),
        ("und", ""),
        ("und", "1 € 😀"),
    ]
    rows = [
        *enumerate(text for _, text in cases),
        (0, texts["aa"]),
        (None, texts["cc"]),
    ]
    predictions = identify_languages(
        with_conflicting_columns(table(spark, TEXTS_SCHEMA, rows)), model
    ).collect()
    expected = [*enumerate(lang for lang, _ in cases), (0, "aa"), (None, "cc")]
    assert to_multiset(row[:2] for row in predictions) == to_multiset(expected)
    assert all(
        row.score == 0 if row.lang_pred == "und" else row.score > 0.9
        for row in predictions
    )


def test_filter_keeps_only_requested_languages(spark, model):
    texts = [
        *(prose(1, 20, syllables) for syllables in SYLLABLES.values()),
        None,
        "日本語" * 50,
    ]
    docs = with_conflicting_columns(table(spark, TEXTS_SCHEMA, enumerate(texts)))
    assert filter_by_language(docs, model).columns == docs.columns
    assert sorted(row.doc_id for row in filter_by_language(docs, model).collect()) == [
        0,
        1,
        2,
    ]
    assert [
        row.doc_id for row in filter_by_language(docs, model, ["cc"]).collect()
    ] == [2]


def test_tie_resolves_to_first_language(spark):
    tied_model = LanguageModel(("aa", "bb"), (b" same text ", b" same text "))
    predictions = identify_languages(
        table(spark, TEXTS_SCHEMA, [(1, "same text " * 20)]), tied_model
    )
    assert predictions.first()[1:3] == ("aa", 0.5)


def test_handles_empty_training_set_and_empty_input(spark, model):
    empty_model = LanguageModel.fit(table(spark, LABELLED_SCHEMA, []))
    predictions = identify_languages(
        table(spark, TEXTS_SCHEMA, [(1, "text")]), empty_model
    )
    assert predictions.collect() == [(1, "und", 0.0, None)]
    assert identify_languages(table(spark, TEXTS_SCHEMA, []), model).collect() == []
