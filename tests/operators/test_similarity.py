"""Tests for similarity joins (checked against brute force), null filling and typo correction."""

import math
import random
from itertools import combinations

import pytest
from lotline.operators.fill import correct_typos, fill_nulls_from_group
from lotline.operators.similarity import find_similar_pairs
from tests.support import to_multiset, table


def edit_distance(left, right):
    costs = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_costs, costs = costs, [i]
        for j, right_char in enumerate(right):
            costs.append(
                min(
                    prev_costs[j] + (left_char != right_char),
                    prev_costs[j + 1] + 1,
                    costs[j] + 1,
                )
            )
    return costs[-1]


def generate_near_duplicates(rng, num_words, max_length):
    """Generate random words with several edited variants each, across two blocking keys."""
    alphabet = "abc é🏠"
    rows = []
    for _ in range(num_words):
        chars = rng.choices(alphabet, k=rng.randrange(max_length))
        for _ in range(5):
            rows.append((rng.choice("xxxy"), "".join(chars)))
            position = rng.randrange(len(chars) + 1)
            chars[position : position + rng.randrange(2)] = rng.choices(
                alphabet, k=rng.randrange(2)
            )
    return rows


@pytest.mark.parametrize("threshold", [0.55, 0.7, 1.0])
def test_similar_pairs_match_brute_force_jaccard(spark, threshold):
    rng = random.Random(5)
    rows = [
        *generate_near_duplicates(rng, 60, 30),
        *generate_near_duplicates(rng, 25, 150),
        *generate_near_duplicates(rng, 2, 3_000),
    ]
    rows += [("x", "aaa"), ("x", "aaaa"), ("x", "abab"), ("x", "baba")]
    trigrams = {
        text: {text[i : i + 3] for i in range(len(text) - 2)} for _, text in rows
    }
    pairs_df = find_similar_pairs(
        table(spark, "block string, text string", [*rows, ("x", None), (None, "aaa")]),
        ["block"],
        "text",
        threshold,
    )
    assert to_multiset(pairs_df) == to_multiset(
        (block, a, b, similarity)
        for (block, a), (other_block, b) in combinations(sorted(set(rows)), 2)
        if block == other_block and trigrams[a] and trigrams[b]
        if (
            similarity := len(trigrams[a] & trigrams[b])
            / len(trigrams[a] | trigrams[b])
        )
        >= threshold
    )


def test_fills_nulls_only_when_group_has_one_distinct_value(spark):
    rows = [
        ("a", "ST"),
        ("a", None),
        ("b", "ST"),
        ("b", "RD"),
        ("b", None),
        (None, "ST"),
    ]
    rows += [(None, None)]
    filled_df = fill_nulls_from_group(
        table(spark, "name string, suffix string", rows), "suffix", ["name"]
    )
    assert to_multiset(filled_df) == to_multiset([rows[0], rows[0], *rows[2:]])


def test_corrects_rare_spelling_within_group(spark):
    rows = [("a", "VELMORA"), ("b", "VELMORA"), ("a", "VELMRA"), ("c", "VELMRA")]
    rows += [("d", "LEE"), ("d", "LEE"), ("d", "LEO")]
    corrected_df = correct_typos(
        table(spark, "place string, name string", rows), "name", ["place"]
    )
    assert to_multiset(corrected_df) == to_multiset(
        [*rows[:2], ("a", "VELMORA"), *rows[3:]]
    )
