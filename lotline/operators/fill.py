"""Fill nulls and correct typos in a column using other rows in the same group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotline.functions.text import extract_designators
from lotline.operators.edit_distance import within_edits
from lotline.operators.joins import splittable_join, semi_join
from lotline.operators.lookups import lookup_join
from lotline.scratch import checkpoint, spool


def fill_nulls_from_group(df: DataFrame, column: str, keys: Sequence[str]) -> DataFrame:
    """Fill nulls in `column` for groups that have exactly one distinct non-null value."""
    fill_values = (
        df.groupBy(*keys)
        .agg(F.min(column).alias("_agreed"), F.max(column).alias("_highest"))
        .filter(F.col("_agreed") == F.col("_highest"))
    )
    joined = splittable_join(df, fill_values, keys, "left")
    return joined.withColumn(column, F.coalesce(column, "_agreed")).select(*df.columns)


def correct_typos(
    df: DataFrame,
    column: str,
    keys: Sequence[str],
    min_ratio: int = 1,
    min_length: int = 5,
    counted_in: DataFrame | None = None,
) -> DataFrame:
    """Replace a spelling with a more frequent one in the same group that is one edit away.

    An edit is an insertion, deletion, substitution or adjacent transposition. Spellings that differ
    in `extract_designators` never match. Frequencies are computed over all of `counted_in`, which
    defaults to `df`. The replacement must be at least `min_ratio` times as frequent and at least
    `min_length` characters long, since one edit can turn a short word into a different word. The
    longer spelling wins a frequency tie, as omitted letters are more common than extra ones.
    """
    spellings = checkpoint(
        _drop_singleton_groups(df.select(*keys, column).dropna().distinct(), keys)
    )
    candidates = spellings.withColumnRenamed(column, "_other")
    edit_pairs = within_edits(spellings, candidates, keys, column, "_other", 1).drop(
        "edits"
    )
    pairs = edit_pairs.union(_find_transpositions(spellings, candidates, column, keys))
    pairs = pairs.filter(
        (F.col(column) != F.col("_other")) & (F.length("_other") >= min_length)
    )
    # Spool first, or the designators would become a join key and be recomputed during the sort.
    pairs, pair_count = spool(pairs)
    if not pair_count:
        return df
    pairs = pairs.filter(extract_designators(column) == extract_designators("_other"))

    score = F.struct(
        F.count("*").alias("rows"), F.length(column), F.col(column).alias("text")
    )
    corpus = df if counted_in is None else counted_in
    paired_spellings = pairs.select(
        F.explode(F.array(column, "_other")).alias(column)
    ).distinct()
    corpus = lookup_join(corpus.select(column), paired_spellings, [column], "left_semi")
    scores, _ = spool(corpus.groupBy(column).agg(score.alias("_own")))
    pairs = splittable_join(pairs, scores, [column])
    pairs = splittable_join(pairs, scores.toDF("_other", "_rival"), ["_other"])
    current = F.col("_own")
    candidate = F.col("_rival")
    corrections = (
        pairs.filter(
            (candidate > current) & (candidate["rows"] >= min_ratio * current["rows"])
        )
        .groupBy(*keys, column)
        .agg(F.max(candidate)["text"].alias("_correct"))
    )
    joined = splittable_join(df, corrections, [*keys, column], "left")
    return joined.withColumn(column, F.coalesce("_correct", column)).select(*df.columns)


def _find_transpositions(
    spellings: DataFrame, candidates: DataFrame, column: str, keys: Sequence[str]
) -> DataFrame:
    """Find pairs of spellings in a group that differ by one adjacent transposition."""
    # Prefilter to the few spellings with an anagram in their group, since only those can match.
    anagram_hash = F.xxhash64(F.sort_array(F.split(column, "")))
    anagrams = _drop_singleton_groups(
        spellings.withColumn("_letters", anagram_hash), [*keys, "_letters"]
    )
    position = F.col("_at")
    swapped = F.overlay(
        column, F.reverse(F.substring(column, position, 2)), position
    ).alias("_other")
    variants = anagrams.withColumn(
        "_at", F.explode(F.sequence(F.lit(1), F.length(column)))
    )
    return semi_join(
        variants.select(*keys, column, swapped), candidates, [*keys, "_other"]
    )


def _drop_singleton_groups(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep only rows whose group has more than one row."""
    multi_row_groups = df.groupBy(*keys).count().filter(F.col("count") > 1)
    return splittable_join(df, multi_row_groups, keys).select(*df.columns)
