"""Tests that each corpus pipeline stage removes exactly the content it targets."""

import pytest

from corpus_pipeline import STAGES, run
from lotline.scratch import spool
from tests.llm.texts import replace_random_words, prose, with_conflicting_columns
from tests.support import table

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

QUESTION = prose("question", 30)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    benchmark_df = table(spark, "item_id long, text string", [(1, QUESTION)])
    benchmark_df.write.parquet(f"{path}/benchmark.parquet")
    table(spark, DOCUMENTS_SCHEMA, []).write.parquet(f"{path}/documents.parquet")
    return str(path)


def test_each_stage_drops_expected_documents(spark, folder):
    clean_texts = {doc_id: prose(doc_id, 120) for doc_id in range(10)}
    raw_texts = {
        doc_id: f"Welcome to our site\n{text}" for doc_id, text in clean_texts.items()
    } | {
        10: prose(10, 100_000),
        20: None,
        21: "",
        22: "12 34 " * 20,
        30: prose(30, 5),
        31: f"{prose(31, 10)} " * 10,
        40: clean_texts[0],
        41: replace_random_words(clean_texts[1], 1, 1),
        None: prose("no id", 50),
        50: f"{prose(50, 100)} {QUESTION}",
    }
    rows = [
        (doc_id, text, "xx" if doc_id else None, None, None)
        for doc_id, text in raw_texts.items()
    ]
    docs_df = with_conflicting_columns(table(spark, DOCUMENTS_SCHEMA, [*rows, rows[2]]))

    dropped_by_stage = []
    expected_dtypes = docs_df.dtypes
    remaining_ids = set(raw_texts)
    for _, stage in STAGES[:-1]:
        docs_df, _ = spool(stage(spark, docs_df, folder))
        assert docs_df.dtypes == expected_dtypes
        output_rows = docs_df.collect()
        dropped_by_stage.append(remaining_ids - {row.doc_id for row in output_rows})
        remaining_ids -= dropped_by_stage[-1]
    assert dropped_by_stage == [{20, 21, 22}, {30, 31}, {40, 41, None}, {50}]

    clean_texts[10] = raw_texts[10]
    assert sorted((row.doc_id, row.text, row.n_chars) for row in output_rows) == [
        (doc_id, text, len(text)) for doc_id, text in clean_texts.items()
    ]
    tokenized_rows = STAGES[-1][1](spark, docs_df, folder).collect()
    assert sorted(row.doc_id for row in tokenized_rows) == sorted(clean_texts)
    assert all(row.n_tokens == len(row.token_ids) > 120 for row in tokenized_rows)


def test_pipeline_handles_empty_input(spark, folder):
    assert run(spark, folder).collect() == []
