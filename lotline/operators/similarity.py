"""An exact trigram similarity join that avoids comparing all pairs within a block."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotline.functions.text import extract_trigrams
from lotline.operators.joins import splittable_join
from lotline.scratch import checkpoint, spool

# Pair signatures grow quadratically with text length, so only use them up to this many trigrams.
MAX_PAIR_SIGNATURE_TRIGRAMS = 64


def find_similar_pairs(
    df: DataFrame, block_keys: Sequence[str], text_col: str, threshold: float
) -> DataFrame:
    """Find all pairs of distinct texts in a block with trigram Jaccard similarity >= `threshold`.

    Returns `block_keys`, `<text_col>_a`, `<text_col>_b` (the later in sort order) and `similarity`.

    Based on Wang, Li and Feng, "Can we beat the prefix filtering?" (SIGMOD 2012). With trigrams
    sorted by ascending frequency, sufficiently similar texts share two trigrams in a short prefix.
    Joining on these pairs stops common words like 'PROPERTIES' from generating candidates.
    """
    if not 0.5 < threshold <= 1:
        raise ValueError("the threshold must be above 0.5 and at most 1")
    # Round the threshold down to a fraction so that the prefilters can use integer arithmetic.
    ratio = Fraction(int(Fraction(str(threshold)) * 1_000), 1_000)

    # Use a surrogate key until the final step to avoid copying long texts once per trigram.
    distinct_texts = df.select(*block_keys, text_col).distinct()
    with_ids = checkpoint(
        distinct_texts.withColumn("serial", F.monotonically_increasing_id())
    ).dropna()
    signatures = checkpoint(
        _summarise_trigrams(with_ids, block_keys, text_col, ratio)
    ).select(
        "block_hash", "serial", "size", "bitmap", F.inline(_build_signatures(ratio))
    )
    left, right = (
        _add_column_suffix(signatures, suffix, ["signature", "block_hash"])
        for suffix in "ab"
    )
    candidates = (
        # Prevent a broadcast: Spark's size estimates ignore the rows added by exploding.
        left.hint("merge")
        .join(right, ["signature", "block_hash"])
        .filter(
            (F.col("serial_a") < F.col("serial_b"))
            & _passes_similarity_prefilter(ratio)
        )
        .select("serial_a", "serial_b", "size_a", "size_b")
        .distinct()
    )
    candidates = splittable_join(
        candidates, _add_column_suffix(with_ids, "a", block_keys), ["serial_a"]
    )
    candidates = splittable_join(
        candidates,
        _add_column_suffix(with_ids, "b", block_keys),
        ["serial_b", *block_keys],
    )

    col_a, col_b = f"{text_col}_a", f"{text_col}_b"
    shared_count = F.col("shared")
    similarity = shared_count / (F.col("size_a") + F.col("size_b") - shared_count)
    overlap = F.size(
        F.array_intersect(extract_trigrams(col_a), extract_trigrams(col_b))
    )
    return (
        # Using explode computes the overlap once per distinct pair instead of inside the join.
        candidates.withColumn("shared", F.explode(F.array(overlap)))
        .withColumns({col_a: F.least(col_a, col_b), col_b: F.greatest(col_a, col_b)})
        .select(*block_keys, col_a, col_b, similarity.alias("similarity"))
        .filter(F.col("similarity") >= threshold)
    )


def _add_column_suffix(df: DataFrame, suffix: str, exclude: Sequence[str]) -> DataFrame:
    return df.toDF(
        *(name if name in exclude else f"{name}_{suffix}" for name in df.columns)
    )


def _summarise_trigrams(
    df: DataFrame, block_keys: Sequence[str], text_col: str, ratio: Fraction
) -> DataFrame:
    """Compute each text's trigram count (`size`), `bitmap` and prefix of `rarest` trigrams.

    The prefix length is the maximum number of unmatched trigrams plus two. Each trigram toggles
    one of the bitmap's 64 bits.
    """
    trigrams = df.select(
        "serial",
        F.xxhash64(*block_keys).alias("block_hash"),
        F.explode(extract_trigrams(text_col)).alias("piece"),
    )
    frequencies, _ = spool(
        trigrams.groupBy("piece").agg(F.count("*").alias("frequency"))
    )
    sorted_trigrams = F.sort_array(F.collect_list(F.struct("frequency", "piece")))[
        "piece"
    ]
    max_unmatched = F.floor(
        F.count("*") * (ratio.denominator - ratio.numerator) / ratio.denominator
    )
    return (
        splittable_join(trigrams, frequencies, ["piece"], "left")
        .groupBy("serial", "block_hash")
        .agg(
            F.count("*").alias("size"),
            F.expr("bit_xor(shiftleft(1L, hash(piece) & 63))").alias("bitmap"),
            F.slice(sorted_trigrams, F.lit(1), (max_unmatched + 2).cast("int")).alias(
                "rarest"
            ),
        )
    )


def _build_signatures(ratio: Fraction) -> Column:
    """Build a `signature` per pair of prefix trigrams (short texts) or per prefix trigram (long).

    Texts that could match both short and long texts get both kinds. `reach` is an upper bound on
    the overlap with any text whose rarest shared trigrams are those in the signature.
    """
    prefix, size = F.col("rarest"), F.col("size")

    def build_entry(position: Column, *trigrams: Column) -> Column:
        max_overlap = size - position + len(trigrams) - 1
        return F.struct(
            F.xxhash64(*trigrams).alias("signature"), max_overlap.alias("reach")
        )

    def build_pairs_ending_at(second: Column, position: Column) -> Column:
        preceding = F.slice(prefix, F.lit(1), position)
        return F.transform(
            preceding, lambda first: build_entry(position, first, second)
        )

    pairs = F.flatten(F.transform(prefix, build_pairs_ending_at))
    singles = F.transform(
        prefix, lambda trigram, position: build_entry(position, trigram)
    )
    needs_singles = (size == 1) | (size >= int(MAX_PAIR_SIGNATURE_TRIGRAMS * ratio))
    signatures = F.array(
        F.when(size <= MAX_PAIR_SIGNATURE_TRIGRAMS, pairs),
        F.when(needs_singles, singles),
    )
    return F.flatten(F.array_compact(signatures))


def _passes_similarity_prefilter(ratio: Fraction) -> Column:
    """Build an integer-arithmetic prefilter with no false negatives and few false positives.

    Each bit that differs between the bitmaps implies a trigram present in only one of the texts.
    """
    total_size = F.col("size_a") + F.col("size_b")
    hamming_distance = F.bit_count(F.col("bitmap_a").bitwiseXOR(F.col("bitmap_b")))
    max_overlap = F.least(
        "reach_a", "reach_b", F.shiftright(total_size - hamming_distance, 1)
    )
    return (
        max_overlap * ratio.denominator >= (total_size - max_overlap) * ratio.numerator
    )
