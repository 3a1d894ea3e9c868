"""Test that the Jaccard similarity join exactly matches an all-pairs comparison."""

from itertools import combinations

import pytest

from lotline.llm.jaccard_join import (
    JaccardJoinSettings,
    drop_near_duplicates,
    cluster_similar_documents,
)
from lotline.llm.queries import near_duplicate_classes
from lotline.llm.sql import NEAR_DUPLICATE_CLASSES
from lotline.operators import lookups
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    TEXTS_SCHEMA,
    assert_matches_sql,
    replace_random_words,
    ascii_lower,
    prose,
    split_on_whitespace,
    with_conflicting_columns,
)
from tests.support import to_multiset, compute_connected_components, table


def brute_force_classes(rows, settings):
    shingle_size = settings.shingle_words
    shingles = {}
    for doc_id, text in rows:
        words = split_on_whitespace(ascii_lower(text))
        starts = range(max(len(words) - shingle_size + 1, 1) if words else 0)
        shingles[doc_id] = {
            tuple(words[start : start + shingle_size]) for start in starts
        }
    edges = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if shingles[a]
        and 100 * len(shingles[a] & shingles[b])
        >= settings.min_percent * len(shingles[a] | shingles[b])
    ]
    endpoints = [(node, edge) for edge in edges for node in edge]
    component_ids = compute_connected_components(endpoints)
    degrees = to_multiset((node,) for node, _ in endpoints)
    return to_multiset(
        (node, len(shingles[node]), component_ids.get(node, node), degrees[(node,)])
        for node in shingles
    )


def make_near_duplicate_texts():
    base_text = prose("story", 150)
    shared_prefix = prose("passage", 80)
    chain_words = prose("chain", 260).split()
    return [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "two  words",
        *[base_text] * 3,
        *(replace_random_words(base_text, seed, 1 + seed % 4) for seed in range(60)),
        *(replace_random_words(base_text, seed, 1) for seed in range(8)),
        *(f"{shared_prefix} {prose(seed, 1 + seed)}" for seed in range(25)),
        *(" ".join(chain_words[start : start + 100]) for start in range(0, 160, 4)),
        *(prose("grows", num_words) for num_words in range(3, 30)),
    ]


def test_corpus_clusters_match_reference_sql(spark, corpus):
    clusters = near_duplicate_classes(spark, corpus)
    assert_matches_sql(clusters, corpus, "documents", NEAR_DUPLICATE_CLASSES)


@pytest.mark.parametrize(
    "settings, broadcast_bytes",
    [
        (JaccardJoinSettings(3, 90, fragments=5, block_size=16), 1 << 20),
        (JaccardJoinSettings(5, 80, 2, 9), 0),
    ],
)
def test_large_clusters_chains_and_borderline_pairs_match_brute_force(
    spark, monkeypatch, settings, broadcast_bytes
):
    monkeypatch.setattr(lookups, "BROADCAST_BYTES", broadcast_bytes)
    rows = [
        ((i * 37) % 211 - 50, text)
        for i, text in enumerate(make_near_duplicate_texts())
    ]
    clusters = cluster_similar_documents(table(spark, TEXTS_SCHEMA, rows), settings)
    assert to_multiset(clusters) == brute_force_classes(rows, settings)


def test_keeps_one_row_per_cluster_with_long_texts_duplicates_and_null_ids(spark):
    long_text = prose("long", 350_000)
    rows = [
        (1, long_text),
        (2, replace_random_words(long_text, 1, 500)),
        (3, f"{prose('long', 200_000)} {prose('another end', 150_000)}"),
        *[(4, "the same row twice")] * 2,
        (5, prose("shorter", 90)),
        (5, prose("longer", 100)),
        (6, None),
        (7, None),
        (8, replace_random_words(prose("longer", 100), 1, 1)),
        (None, "no id"),
    ]
    docs = with_conflicting_columns(table(spark, TEXTS_SCHEMA, rows))
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert to_multiset(row[:2] for row in deduplicated.collect()) == to_multiset(
        rows[i] for i in (0, 2, 3, 6, 7, 8)
    )


def test_empty_input_returns_no_clusters(spark):
    assert cluster_similar_documents(table(spark, TEXTS_SCHEMA, [])).collect() == []


def test_rejects_zero_similarity_threshold():
    with pytest.raises(ValueError, match="min_percent"):
        JaccardJoinSettings(min_percent=0)
