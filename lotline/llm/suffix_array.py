"""Suffix arrays over token streams, used to find n-grams shared across pages."""

import numpy as np


def build_suffix_array(tokens: np.ndarray) -> np.ndarray:
    """Return the start index of every suffix in sorted order, using prefix doubling.

    As in Larsson and Sadakane, "Faster suffix sorting" (2007), each pass sorts only the suffixes
    that are still tied, so unique text drops out after two or three passes.
    """
    size = len(tokens)
    suffix_array = np.arange(size)
    # An extra sentinel entry with rank 0 represents all positions past the end.
    rank = np.zeros(size + 1, np.int64)
    tied, keys, depth = np.arange(size), tokens, 1
    while len(tied):
        sort_order = np.argsort(keys)
        suffix_array[tied], keys = suffix_array[tied[sort_order]], keys[sort_order]
        is_group_start = np.append(True, keys[1:] != keys[:-1])
        rank[suffix_array[tied]] = np.maximum.accumulate(tied * is_group_start) + 1
        tied = tied[~(is_group_start & np.append(is_group_start[1:], True))]
        suffixes = suffix_array[tied]
        keys = rank[suffixes] * (size + 1) + rank[np.minimum(suffixes + depth, size)]
        depth *= 2
    return suffix_array


def count_pages_sharing_ngram(
    tokens: np.ndarray, page_ids: np.ndarray, length: int
) -> np.ndarray:
    """Count the distinct pages containing the `length`-token n-gram starting at each position.

    Occurrences of an n-gram are adjacent in the suffix array, so each group of suffixes sharing a
    prefix of that length is one n-gram. Positions too close to the end for a full n-gram count as 1.
    """
    suffix_array = build_suffix_array(tokens)
    matches = np.flatnonzero(
        np.maximum(suffix_array[:-1], suffix_array[1:]) + length <= len(tokens)
    )
    for offset in reversed(range(length)):
        matches = matches[
            tokens[suffix_array[matches] + offset]
            == tokens[suffix_array[matches + 1] + offset]
        ]

    ngram_ids = np.tile(np.cumsum(np.diff(matches, prepend=-2) > 1), 2)
    starts = suffix_array[np.concatenate([matches, matches + 1])]
    stride = page_ids.max(initial=0) + 1
    distinct_page_counts = np.bincount(
        np.unique(ngram_ids * stride + page_ids[starts]) // stride
    )
    counts = np.ones(len(tokens), np.int64)
    counts[starts] = distinct_page_counts[ngram_ids]
    return counts
