"""Tests for k-nearest-neighbour document quality scoring."""

from statistics import fmean

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lotline.llm.corpus import is_held_out, read_corpus_table
from lotline.llm.neighbour_vote import NeighbourModel, score_quality
from lotline.llm.queries import quality_scores
from tests.llm.texts import (
    TEXTS_SCHEMA,
    prose,
    read_parquet_rows,
    with_conflicting_columns,
)
from tests.support import to_multiset, table

LABELS_SCHEMA = "doc_id long, label int"


def spam(seed, words):
    """Generate synthetic spam text."""
    return "!!! ".join(prose(seed, words).upper().split())


def test_predicts_held_out_labels_without_leakage(spark, corpus, tmp_path):
    scores = quality_scores(spark, corpus).collect()
    true_labels = {
        row["doc_id"]: row["quality"] for row in read_parquet_rows(corpus, "labels")
    }
    for label in (0, 1):
        held_out_rows = [
            row
            for row in scores
            if row.held_out and true_labels.get(row.doc_id) == label
        ]
        assert fmean(row.predicted == label for row in held_out_rows) > 0.9

    flipped_quality = F.when(is_held_out(), 1 - F.col("quality")).otherwise(
        F.col("quality")
    )
    labels_df = read_corpus_table(spark, corpus, "labels").withColumn(
        "quality", flipped_quality
    )
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{corpus}/documents.parquet")
    assert to_multiset(quality_scores(spark, str(tmp_path))) == to_multiset(scores)


@pytest.fixture(scope="module")
def model(spark):
    docs = [(i, (spam, prose)[i % 2](i, 30 + i)) for i in range(80)]
    labels = [
        *((i, i % 2) for i in range(80)),
        (1, 1),
        (80, 1),
        (81, None),
        (99, 0),
        (None, 0),
    ]
    docs = table(
        spark,
        TEXTS_SCHEMA,
        [*docs, docs[0], (80, None), (81, "unlabelled"), (None, "no id")],
    )
    return NeighbourModel.fit(
        with_conflicting_columns(docs), table(spark, LABELS_SCHEMA, labels), 50, 8
    )


def test_votes_match_brute_force_knn(model):
    texts = pa.array([f"{prose(i, i)} {spam(i, 40 - i)}" for i in range(1, 40)])
    expected = []
    for vector in model.embed(texts):
        nearest = sorted(zip(model.vectors @ vector, model.labels), reverse=True)[:30]
        expected.append(
            sum(sim * label for sim, label in nearest) / sum(sim for sim, _ in nearest)
        )
    assert len(model.labels) <= 50
    assert np.allclose(model.vote(texts, 30), expected)


def test_scores_edge_case_long_and_duplicate_rows(spark, model):
    mostly_spam = f"{prose(1, 2_000)} {spam(1, 300_000)}"
    rows = [
        (1, None),
        (2, " \n"),
        *[(3, prose(3, 50))] * 2,
        (None, spam(4, 50)),
        (5, mostly_spam),
    ]
    scores_df = score_quality(
        with_conflicting_columns(table(spark, TEXTS_SCHEMA, rows)), model
    )
    assert to_multiset(scores_df) == to_multiset(
        [(1, 0.0), (2, 0.0), (3, 1.0), (3, 1.0), (None, 0.0), (5, 0.0)]
    )


def test_vote_includes_all_tied_neighbours(spark):
    docs_df = table(spark, TEXTS_SCHEMA, [(i, "the very same text") for i in range(4)])
    tied_model = NeighbourModel.fit(
        docs_df, table(spark, LABELS_SCHEMA, enumerate([1, 1, 1, 0]))
    )
    assert {
        row.score for row in score_quality(docs_df, tied_model, neighbours=1).collect()
    } == {0.75}


def test_handles_empty_labels_and_documents(spark, model):
    docs_df = table(spark, TEXTS_SCHEMA, [(1, "text")])
    empty_model = NeighbourModel.fit(docs_df, table(spark, LABELS_SCHEMA, []))
    assert score_quality(docs_df, empty_model).collect() == [(1, 0.5)]
    assert score_quality(table(spark, TEXTS_SCHEMA, []), model).collect() == []
