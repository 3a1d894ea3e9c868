"""An exact Jaccard similarity self-join on word shingles (n-grams), using vertical partitioning.

Based on Rong et al., "Fast and scalable distributed set similarity joins for big data analytics"
(ICDE 2017). Shingles are ordered by their 64-bit hash and range-partitioned into fragments. The
overlap of two sets is counted per fragment and summed per pair. Two sets are linked if their
similarity meets the threshold.

Three exact optimisations avoid comparing or materialising all pairs:

1. Documents with identical sets are deduplicated to one representative.
2. A prefix filter partitions the sets into candidate groups, with no links between groups.
3. In a large group, each set is encoded as its difference from the group's centroid. Sets close to
   the centroid are linked without comparison, sets with too many unique differences are pruned, and
   the rest are compared block by block.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from lotline.llm.batches import (
    Words,
    to_list_array,
    map_rows,
    sizes_to_offsets,
    apply_text_udf,
    hash_windows,
)
from lotline.llm.corpus import exclude_documents
from lotline.operators.dedup import top_n_per_group
from lotline.operators.graph import find_connected_groups
from lotline.operators.joins import splittable_join, with_group_aggregates
from lotline.operators.lookups import Lookup, lookup_join
from lotline.scratch import spool

# Prefixes are sized so that linked sets share this many prefix shingles, which is rare by chance.
_MIN_PREFIX_OVERLAP = 3

# A shingle in more prefixes than this groups its sets directly, without generating pairs.
_MAX_PAIRWISE_SETS = 64

# The number of sets sampled to compute a large group's centroid. Any centroid gives the same links.
_CENTROID_SAMPLE_SIZE = 15

# The maximum number of shingles per matrix multiplication.
_MATMUL_CHUNK_WIDTH = 8192


@dataclass(frozen=True)
class JaccardJoinSettings:
    """Similarity and partitioning settings for the Jaccard join.

    Attributes:
        shingle_words: The number of words per shingle.
        min_percent: The minimum Jaccard similarity for a link, in percent.
        fragments: The number of ranges that the shingle hash space is partitioned into.
        block_size: The approximate number of sets per block. Blocks are compared pairwise.
    """

    shingle_words: int = 5
    min_percent: int = 80
    fragments: int = 8
    block_size: int = 256

    def __post_init__(self):
        if not 0 < self.min_percent <= 100:
            raise ValueError("min_percent must be above 0 and at most 100")
        if min(self.shingle_words, self.fragments, self.block_size) < 1:
            raise ValueError("shingle_words, fragments and block_size must be positive")

    def least_overlap(self, size: int) -> int:
        """Return the minimum overlap between a set of `size` shingles and any set linked to it."""
        return -(-size * self.min_percent // 100)

    def lead_overlap(self, size: int) -> int:
        """Return how many shared shingles the set's extended prefix (`lead`) is sized to contain."""
        return min(self.least_overlap(size), 32 + size // 16)


def cluster_similar_documents(
    docs_df: DataFrame, settings: JaccardJoinSettings = JaccardJoinSettings()
) -> DataFrame:
    """Link documents with similar shingle sets and cluster them into connected components.

    Text is split on ASCII whitespace, with A-Z lowercased. A text shorter than one shingle uses its
    whole word sequence as its only shingle. Returns one row per `doc_id` with `n_shingles`, the
    size of its set; `component_id`, the lowest id in its connected component, including its own;
    and `n_links`, the number of other documents directly linked to it.

    A text that is null or has no words has no links. Rows with a null id are dropped. For duplicate
    ids, one row with the largest set is used. Other columns are ignored.
    """
    texts = docs_df.filter(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), "text"
    )
    summary = apply_text_udf(
        "text",
        partial(_summarise_shingle_sets, settings),
        "size long, fingerprint binary, prefix struct<size: int, witnesses: int>, lead array<long>",
    )
    sets_df, _ = spool(
        texts.withColumn("set", summary).select("doc_id", "text_hash", "set.*")
    )
    largest_set = F.max(F.struct("size", "fingerprint", "prefix", "text_hash"))
    doc_sets_df = (
        sets_df.groupBy("doc_id")
        .agg(largest_set.alias("set"), (F.count("*") == 1).alias("has_one_row"))
        .select("doc_id", "set.*", "has_one_row")
    )
    representative = F.min(F.struct("doc_id", "text_hash", "has_one_row"))
    distinct_sets_df, _ = spool(
        doc_sets_df.filter(F.col("size") > 0)
        .groupBy("fingerprint", "size", "prefix")
        .agg(representative.alias("first"), F.count("*").alias("copies"))
        .select("fingerprint", "size", "prefix", "first.*", "copies")
    )

    candidates_df = _find_candidate_groups(
        _find_shared_prefix_grams(sets_df, distinct_sets_df)
    ).join(distinct_sets_df, "doc_id")
    linked_df = _link_candidates(
        texts, candidates_df.drop("fingerprint", "prefix", "has_one_row"), settings
    )
    clusters_df = distinct_sets_df.join(linked_df, "doc_id", "left").select(
        "fingerprint",
        F.coalesce("component_id", "doc_id").alias("component_id"),
        (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
    )
    return splittable_join(doc_sets_df, clusters_df, ["fingerprint"], "left").select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )


def drop_near_duplicates(
    docs_df: DataFrame, settings: JaccardJoinSettings = JaccardJoinSettings()
) -> DataFrame:
    """Keep the row with the lowest id in each cluster from `cluster_similar_documents`.

    All columns are preserved. Texts without words are all kept, and rows with a null id are
    dropped. If a retained id has several rows, one row with the longest text is kept.
    """
    clusters_df = cluster_similar_documents(docs_df, settings)
    deduped_df = exclude_documents(
        docs_df, clusters_df.filter(F.col("doc_id") != F.col("component_id"))
    )
    duplicate_ids = Lookup(
        deduped_df.groupBy("doc_id").count().filter(F.col("count") > 1).select("doc_id")
    )
    if not duplicate_ids.count:
        return deduped_df
    rank = F.struct(F.length("text"), F.xxhash64(F.struct("*").cast("string")))
    packed_df = deduped_df.select(
        "doc_id", rank.alias("rank"), F.struct("*").alias("row")
    )
    longest_per_id = duplicate_ids.joined_to(packed_df, ["doc_id"]).groupBy("doc_id")
    longest_per_id = longest_per_id.agg(F.max_by("row", "rank").alias("row")).select(
        "row.*"
    )
    return (
        duplicate_ids.joined_to(packed_df, ["doc_id"], "left_anti")
        .select("row.*")
        .union(longest_per_id)
    )


def _iter_shingle_sets(texts: pa.Array, shingle_words: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct shingle hashes of each text."""
    words = Words.of(pc.ascii_lower(texts))
    word_hashes = words.hashes()
    shingle_hashes = hash_windows(word_hashes, shingle_words)
    for start, count in zip(
        sizes_to_offsets(words.counts).tolist(), words.counts.tolist()
    ):
        if count >= shingle_words:
            shingles = np.sort(
                shingle_hashes[start : start + count - shingle_words + 1]
            )
            yield shingles[np.append(True, shingles[1:] != shingles[:-1])]
        else:
            yield hash_windows(word_hashes[start : start + count], max(count, 1))


def _summarise_shingle_sets(settings: JaccardJoinSettings, texts: pa.Array) -> tuple:
    """Return each set's size, fingerprint, (prefix size, required overlap) and extended prefix."""
    sizes = []
    fingerprints = []
    prefix_specs = []
    extended_prefixes = []
    for shingles in _iter_shingle_sets(texts, settings.shingle_words):
        size = len(shingles)
        min_match_size = settings.least_overlap(size)
        extended_prefix = shingles[
            : size - min_match_size + settings.lead_overlap(size)
        ]
        guaranteed_overlap = settings.lead_overlap(min_match_size)
        required_overlap = min(guaranteed_overlap, _MIN_PREFIX_OVERLAP)
        sizes.append(size)
        fingerprints.append(xxh3_128_digest(shingles.tobytes()))
        prefix_specs.append(
            (
                len(extended_prefix) - guaranteed_overlap + required_overlap,
                required_overlap,
            )
        )
        extended_prefixes.append(extended_prefix)
    return sizes, fingerprints, prefix_specs, _pack_shingle_sets(extended_prefixes)


def _pack_shingle_sets(sets: list[np.ndarray]) -> pa.ListArray:
    return to_list_array(
        np.concatenate(sets).view(np.int64), [len(shingles) for shingles in sets]
    )


def _find_shared_prefix_grams(
    sets_df: DataFrame, distinct_sets_df: DataFrame
) -> DataFrame:
    """Return each `gram` in a distinct set's prefix that also occurs in other sets.

    A set's extended prefix (`lead`) holds its first shingles in hash order, sized so that those of
    linked sets share `lead_overlap` shingles (Wang, Li and Feng, "Can we beat the prefix
    filtering?", SIGMOD 2012). They therefore still share `witnesses` shingles after each drops
    nearly `lead_overlap` of its most frequent ones. The remainder is the prefix, which excludes
    common phrases and boilerplate.
    """
    frequencies_df = (
        sets_df.select("doc_id", F.explode("lead").alias("gram"))
        .groupBy("gram")
        .agg(F.count("*").alias("count"), F.min("doc_id").alias("doc_id"))
    )
    # Most shingles occur only once, so materialise just a per-document count for those.
    is_singleton = F.col("count") == 1
    counts_df, _ = spool(
        frequencies_df.groupBy(
            F.when(~is_singleton, F.col("gram")).alias("gram"),
            F.when(is_singleton, F.col("doc_id")).alias("doc_id"),
        ).agg(F.sum("count").alias("count"))
    )
    shared_counts_df = counts_df.filter(F.col("gram").isNotNull()).select(
        "gram", "count"
    )
    singleton_counts_df = counts_df.filter(F.col("gram").isNull()).select(
        "doc_id", "count"
    )

    # Excluding singletons, a prefix must still be long enough for the required overlap. The count
    # for a duplicate id may include another text's singletons, so it is ignored.
    remaining_size = F.col("prefix.size") - F.coalesce(
        F.when(F.col("has_one_row"), F.col("count")), F.lit(0)
    )
    candidates_df = (
        distinct_sets_df.join(singleton_counts_df, "doc_id", "left")
        .select(
            "doc_id",
            "text_hash",
            "copies",
            "prefix.witnesses",
            remaining_size.cast("int").alias("rest"),
        )
        .filter(F.col("rest") >= F.col("witnesses"))
    )
    extended_prefixes_df = lookup_join(sets_df, candidates_df, ["doc_id", "text_hash"])
    return (
        splittable_join(
            extended_prefixes_df.withColumn("gram", F.explode("lead")),
            shared_counts_df,
            ["gram"],
        )
        .groupBy("doc_id", "copies", "witnesses", "rest")
        .agg(F.sort_array(F.collect_set(F.struct("count", "gram"))).alias("rarest"))
        .select("*", F.inline(F.slice("rarest", 1, F.col("rest"))))
        .filter(F.col("count") > F.col("copies"))
        .select("doc_id", "witnesses", "gram")
    )


def _find_candidate_groups(prefixes_df: DataFrame) -> DataFrame:
    """Return the `doc_id` and candidate `group` of every distinct set that may have a link.

    Requiring several shared prefix shingles prevents chance matches from merging the whole corpus
    into one group.
    """
    postings_df = with_group_aggregates(
        spool(prefixes_df)[0], ["gram"], holders=F.count("*")
    )
    rare_df = postings_df.filter(F.col("holders") <= _MAX_PAIRWISE_SETS).select(
        "gram", "doc_id", "witnesses"
    )
    pairs_df = (
        rare_df.join(rare_df.toDF("gram", "other", "its_witnesses"), "gram")
        .filter(F.col("doc_id") < F.col("other"))
        .groupBy(
            "doc_id", "other", F.least("witnesses", "its_witnesses").alias("needed")
        )
        .count()
        .filter(F.col("count") >= F.col("needed"))
        .select(F.explode(F.array("doc_id", "other")), F.xxhash64("doc_id", "other"))
    )
    frequent_df = postings_df.filter(F.col("holders") > _MAX_PAIRWISE_SETS).select(
        "doc_id", "gram"
    )
    return find_connected_groups(
        pairs_df.union(frequent_df).toDF("member", "key")
    ).toDF("doc_id", "group")


def _link_candidates(
    texts: DataFrame, candidates: DataFrame, settings: JaccardJoinSettings
) -> DataFrame:
    """Return each linked set's `component_id` and number of `links` to documents with other sets."""

    def compute_shingle_sets(batch: pa.Array) -> list[pa.Array]:
        return [
            _pack_shingle_sets(list(_iter_shingle_sets(batch, settings.shingle_words)))
        ]

    candidates = Lookup(candidates)
    shingles = apply_text_udf("text", compute_shingle_sets, "grams array<long>")[
        "grams"
    ]
    sets_df = (
        candidates.joined_to(texts, ["doc_id", "text_hash"])
        .dropDuplicates(["doc_id"])
        .select("group", "doc_id", "size", "copies", shingles.alias("grams"))
    )
    group_sizes_df = candidates.rows.groupBy("group").count()
    large_groups = Lookup(
        group_sizes_df.filter(F.col("count") > settings.block_size).select("group")
    )
    if not large_groups.count:
        return _link_small_groups(sets_df, settings)
    sets_df, _ = spool(sets_df)
    small_group_links_df = _link_small_groups(
        large_groups.joined_to(sets_df, ["group"], "left_anti"), settings
    )
    return small_group_links_df.unionByName(
        _link_large_groups(large_groups.joined_to(sets_df, ["group"]), settings)
    )


def _link_small_groups(sets_df: DataFrame, settings: JaccardJoinSettings) -> DataFrame:
    """Compare each small group as a single tile, so its components need no further merging."""
    single_tile_cols = {
        "length": F.col("size"),
        "block": F.lit(0),
        "other_block": F.lit(0),
    }
    return _compare_tiles(sets_df.withColumns(single_tile_cols), settings)


def _link_large_groups(sets_df: DataFrame, settings: JaccardJoinSettings) -> DataFrame:
    """Compare blocks pairwise, skipping core-to-core pairs, and merge components across tiles.

    For threshold t, two sets are linked if their symmetric difference is at most (1 - t) / (1 + t)
    of their combined size. By the triangle inequality, this holds if each differs from the centroid
    by no more than its own share of that bound. Such sets form the core.
    """
    min_percent = settings.min_percent
    unique_diff_count = F.col("length") - F.size("grams")
    is_candidate = unique_diff_count * min_percent <= F.col("size") * (
        100 - min_percent
    )
    is_core = F.col("length") * (100 + min_percent) <= F.col("size") * (
        100 - min_percent
    )
    sets_df, _ = spool(_diff_from_centroids(sets_df, settings).filter(is_candidate))
    group_stats_df = sets_df.groupBy("group").agg(
        F.ceil(F.count_if(~is_core) / settings.block_size).alias("outer_blocks"),
        F.ceil(F.count_if(is_core) / settings.block_size).alias("core_blocks"),
        F.min(F.when(is_core, F.col("doc_id"))).alias("core_id"),
        F.sum(F.when(is_core, F.col("copies"))).alias("core_copies"),
    )
    sets_df = lookup_join(sets_df, group_stats_df, ["group"])

    outer_blocks = F.col("outer_blocks")
    core_blocks = F.col("core_blocks")
    id_hash = F.xxhash64("doc_id")
    block = F.when(is_core, outer_blocks + F.pmod(id_hash, core_blocks)).otherwise(
        F.pmod(id_hash, outer_blocks)
    )
    other_blocks = F.sequence(
        F.lit(0),
        F.when(is_core, outer_blocks).otherwise(outer_blocks + core_blocks) - 1,
    )
    tiled_df = sets_df.filter(outer_blocks > 0).select(
        "*", block.alias("block"), F.explode(other_blocks).alias("other_block")
    )
    core_links_df = sets_df.filter(is_core).select(
        "doc_id", "core_id", F.col("core_copies") - F.col("copies")
    )
    partial_links_df, _ = spool(_compare_tiles(tiled_df, settings).union(core_links_df))
    components_df = find_connected_groups(
        partial_links_df.select("doc_id", "component_id").toDF("member", "key")
    )
    link_counts_df = partial_links_df.groupBy("doc_id").agg(
        F.sum("links").alias("links")
    )
    return components_df.toDF("doc_id", "component_id").join(link_counts_df, "doc_id")


def _diff_from_centroids(
    sets_df: DataFrame, settings: JaccardJoinSettings
) -> DataFrame:
    """Replace each set with its symmetric difference from its group's centroid.

    This preserves the symmetric difference between any two sets. `length` is the full size of a
    set's difference, and `grams` keeps only the shingles that are also in another set's difference
    in the group. The centroid contains the shingles found in a majority of a small sample of sets.
    """
    sample_order = [F.xxhash64("doc_id")]
    centroids_df = (
        top_n_per_group(sets_df, ["group"], sample_order, _CENTROID_SAMPLE_SIZE, "rank")
        .select("group", F.explode("grams").alias("gram"))
        .groupBy("group", "gram")
        .count()
        .filter(2 * F.col("count") > min(_CENTROID_SAMPLE_SIZE, settings.block_size))
        .groupBy("group")
        .agg(F.collect_list("gram").alias("centre"))
    )
    centroid = F.coalesce("centre", F.array())
    symmetric_diff = F.concat(
        F.array_except("grams", centroid), F.array_except(centroid, "grams")
    )
    key_cols = sets_df.drop("grams").columns
    diffs_df = lookup_join(sets_df, centroids_df, ["group"], "left").select(
        *key_cols, F.explode_outer(symmetric_diff).alias("gram")
    )
    shared_diffs_df = (
        diffs_df.groupBy("group", "gram").count().filter(F.col("count") > 1)
    )
    return (
        splittable_join(diffs_df, shared_diffs_df, ["group", "gram"], "left")
        .groupBy(*key_cols)
        .agg(
            F.count("gram").alias("length"),
            F.collect_list(F.when(F.col("count") > 1, F.col("gram"))).alias("grams"),
        )
    )


class _Segment(NamedTuple):
    """One set's shingles in one fragment, assigned to a tile (a pair of blocks in its group)."""

    group: int
    low_block: int
    high_block: int
    fragment: int
    block: int
    doc_id: int
    size: int
    length: int
    copies: int
    grams: np.ndarray


_TILE_KEYS = _Segment._fields[:3]


def _compare_tiles(tiled_df: DataFrame, settings: JaccardJoinSettings) -> DataFrame:
    """Return the link count and lowest connected id for each set, per tile in which it has links."""

    def is_in_fragment(shingle: Column) -> Column:
        # Shingle hashes are ordered as unsigned integers, and fragments are equal-width ranges.
        scaled_hash = F.shiftrightunsigned(shingle, 32) * settings.fragments
        return F.shiftright(scaled_hash, 32) == F.col("fragment")

    segments_df = (
        tiled_df.withColumn("low_block", F.least("block", "other_block"))
        .withColumn("high_block", F.greatest("block", "other_block"))
        .withColumn("fragment", F.explode(F.lit(list(range(settings.fragments)))))
        .withColumn("grams", F.filter("grams", is_in_fragment))
        .select(*_Segment._fields)
    )

    def process_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for _, tile in groupby(map(_Segment._make, rows), attrgetter(*_TILE_KEYS)):
            yield from _find_tile_links(tile, settings.min_percent)

    sorted_df = segments_df.repartition(*_TILE_KEYS).sortWithinPartitions(
        *_TILE_KEYS, "fragment", "doc_id"
    )
    return map_rows(
        sorted_df, process_partition, "doc_id long, component_id long, links long"
    )


def _find_tile_links(tile: Iterable[_Segment], min_percent: int) -> Iterator[tuple]:
    """Sum a tile's partial overlaps, loading one fragment at a time, and apply the threshold."""
    overlaps = 0
    for _, fragment in groupby(tile, attrgetter("fragment")):
        segments = list(fragment)
        low_idx = np.flatnonzero(
            [segment.block == segment.low_block for segment in segments]
        )
        high_idx = np.flatnonzero(
            [segment.block == segment.high_block for segment in segments]
        )
        overlaps += _count_partial_overlaps(
            [segment.grams for segment in segments], low_idx, high_idx
        )

    metadata = map(attrgetter("doc_id", "size", "length", "copies"), segments)
    ids, sizes, lengths, copies = np.array(list(metadata)).T
    diff_sizes = lengths[low_idx, None] + lengths[high_idx] - 2 * overlaps
    diff_bound = (sizes[low_idx, None] + sizes[high_idx]) * (100 - min_percent)
    adjacency = np.zeros((len(ids), len(ids)), bool)
    adjacency[np.ix_(low_idx, high_idx)] = (
        diff_sizes * (100 + min_percent) <= diff_bound
    )
    adjacency |= adjacency.T
    np.fill_diagonal(adjacency, False)
    results = np.stack(
        [ids, ids[_label_components(adjacency)], adjacency @ copies], axis=1
    )
    return map(tuple, results[adjacency.any(axis=1)].tolist())


def _count_partial_overlaps(
    segments: list[np.ndarray], low_idx: np.ndarray, high_idx: np.ndarray
) -> np.ndarray:
    """Count the shingles that each segment in `low_idx` shares with each segment in `high_idx`."""
    row_idx = np.repeat(
        np.arange(len(segments)), [len(shingles) for shingles in segments]
    )
    _, inverse, counts = np.unique(
        np.concatenate(segments), return_inverse=True, return_counts=True
    )
    is_shared = counts > 1
    col_idx = np.where(is_shared, np.cumsum(is_shared) - 1, -1)[inverse]
    num_shared = np.count_nonzero(is_shared)

    overlaps = np.zeros((len(low_idx), len(high_idx)), np.int64)
    for start in range(0, num_shared, _MATMUL_CHUNK_WIDTH):
        in_chunk = (col_idx >= start) & (col_idx < start + _MATMUL_CHUNK_WIDTH)
        incidence = np.zeros(
            (len(segments), min(num_shared - start, _MATMUL_CHUNK_WIDTH)), np.float32
        )
        incidence[row_idx[in_chunk], col_idx[in_chunk] - start] = 1
        overlaps += (incidence[low_idx] @ incidence[high_idx].T).astype(np.int64)
    return overlaps


def _label_components(adjacency: np.ndarray) -> np.ndarray:
    labels = np.arange(len(adjacency))
    while True:
        new_labels = np.where(adjacency, labels, labels[:, None]).min(axis=1)
        if np.array_equal(new_labels, labels):
            return labels
        labels = new_labels[new_labels]
