"""Test positional index phrase search and benchmark contamination detection."""

import hashlib
import random

import pytest

from lotline.llm.decontamination import measure_contamination, drop_contaminated
from lotline.llm.positional_index import PositionalIndex
from lotline.llm.queries import benchmark_contamination
from lotline.operators import lookups
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    TEXTS_SCHEMA,
    tokenize_normalized,
    prose,
    read_parquet_rows,
    with_conflicting_columns,
)
from tests.support import to_multiset, table

ITEMS_SCHEMA = "item_id long, text string"


def brute_force_scan(docs, items):
    """Check every benchmark n-gram at every position of each document.

    Yields the document ID, word count, matched word count, matched item IDs and contamination flag.
    """
    items_by_ngram = {}
    for item_id, text in items:
        words = tokenize_normalized(text)
        for start in range(max(len(words) - 12, 1) if words else 0):
            items_by_ngram.setdefault(tuple(words[start : start + 13]), set()).add(
                item_id
            )
    lengths = set(map(len, items_by_ngram))
    for doc_id, text in docs:
        words = tokenize_normalized(text)
        hit_positions = set()
        matched_ids = set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if item_ids := items_by_ngram.get(tuple(words[start : start + length])):
                    hit_positions.update(range(start, start + length))
                    matched_ids |= item_ids - {None}
        yield doc_id, len(words), len(hit_positions), sorted(matched_ids), bool(
            hit_positions
        ) and 20 * len(hit_positions) >= len(words)


def test_corpus_report_matches_brute_force(spark, corpus):
    docs = [
        (row["doc_id"], row["text"]) for row in read_parquet_rows(corpus, "documents")
    ]
    items = [tuple(row.values()) for row in read_parquet_rows(corpus, "benchmark")]

    def hash_ids(ids):
        return hashlib.sha256(",".join(sorted(map(str, ids))).encode()).hexdigest()

    expected = [
        (*row[:3], len(row[3]), hash_ids(row[3]), row[4])
        for row in brute_force_scan(docs, items)
    ]
    assert any(row[-1] for row in expected)
    assert to_multiset(
        benchmark_contamination(spark, corpus).drop("n_near")
    ) == to_multiset(expected)


def test_edge_cases_match_brute_force_without_broadcast(spark, monkeypatch):
    monkeypatch.setattr(lookups, "BROADCAST_BYTES", 0)
    question = prose("question", 30)
    short_item = prose("short", 13)
    texts = [
        question,
        question.upper(),
        short_item,
        "a " * 13,
        "a a b",
        *EDGE_CASE_TEXTS,
    ]
    items = [*enumerate(texts), (0, question), (None, "nameless item")]
    texts = [
        *EDGE_CASE_TEXTS,
        question.replace(" ", ", ").title(),
        " ".join(question.split()[:12]),
        f"{short_item} {prose(1, 247)}",
        f"{prose(1, 248)} {short_item}",
        f"{prose(2, 200_000)} {question}",
        "a " * 500 + "b",
        "a nameless item",
    ]
    docs = list(enumerate(texts))
    index = PositionalIndex.build(
        table(spark, TEXTS_SCHEMA, [*docs, docs[7], (None, question)])
    )
    report = measure_contamination(
        index, with_conflicting_columns(table(spark, ITEMS_SCHEMA, items))
    )
    assert to_multiset(report.drop("n_near")) == to_multiset(
        brute_force_scan(docs, items)
    )


def test_proximity_search_in_reloaded_index(spark, tmp_path):
    rng, slop = random.Random(5), 2
    docs = [rng.choices("abcdefg", [9, 7, 5, 4, 3, 2, 1], k=60) for _ in range(12)]
    phrases = [rng.choices("abcdefg", k=size) for size in (1, 2, 2, 3, 3, 4, 5)] + [
        ["a", "z"]
    ]
    word_counts = to_multiset((word,) for words in docs for word in words)

    expected = []
    for phrase_id, phrase in enumerate(phrases):
        anchor = min(range(len(phrase)), key=lambda i: word_counts[(phrase[i],)])
        for doc_id, words in enumerate(docs):
            positions = {
                word: [pos for pos, w in enumerate(words) if w == word]
                for word in phrase
            }
            for start in (pos - anchor for pos in positions[phrase[anchor]]):
                distance = max(
                    min(
                        (abs(pos - start - offset) for pos in positions[word]),
                        default=99,
                    )
                    for offset, word in enumerate(phrase)
                )
                if distance <= slop:
                    expected.append((doc_id, phrase_id, start, len(phrase), distance))

    path = str(tmp_path / "index")
    PositionalIndex.build(
        table(spark, TEXTS_SCHEMA, enumerate(map(" ".join, docs))), path
    )
    phrases_df = table(spark, "phrase_id long, words array<string>", enumerate(phrases))
    assert {row[-1] for row in expected} == {0, 1, 2}
    assert to_multiset(
        PositionalIndex(spark, path).search(phrases_df, slop)
    ) == to_multiset(expected)


@pytest.mark.parametrize(
    "items, kept", [([(1, prose(0, 20))], [1, 2, 2]), ([], [0, 1, 2, 2])]
)
def test_only_contaminated_rows_are_dropped(spark, items, kept):
    rows = [(0, prose(0, 50)), (1, None), *[(2, prose(2, 50))] * 2, (None, "no id")]
    docs = with_conflicting_columns(table(spark, TEXTS_SCHEMA, rows))
    decontaminated = drop_contaminated(docs, table(spark, ITEMS_SCHEMA, items))
    assert decontaminated.columns == docs.columns
    assert sorted(row.doc_id for row in decontaminated.collect()) == kept


def test_empty_corpus_returns_empty_report(spark):
    index = PositionalIndex.build(table(spark, TEXTS_SCHEMA, []))
    assert (
        measure_contamination(index, table(spark, ITEMS_SCHEMA, [(1, "a b")])).collect()
        == []
    )
