"""Skew-aware one-to-many joins from a parent table to several child tables."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotline.operators.joins import splittable_join, semi_join, anti_join
from lotline.operators.tables import union_all
from lotline.scratch import spool

# Approximate maximum number of rows that one task should process for a single key.
HOT_KEY_ROWS = 100_000

# Expected number of sampled rows for a key at the hot key threshold.
_SAMPLES_PER_HOT_KEY = 50


def find_hot_keys(
    tables: Iterable[DataFrame], keys: Sequence[str], rows: int = HOT_KEY_ROWS
) -> DataFrame | None:
    """Return the keys with roughly `rows` or more rows across `tables`, or None if there are none.

    Counts are estimated from a sample. Sampling error only affects which join strategy
    `fan_out_join` uses for a key, not its result.
    """
    fraction = min(1.0, _SAMPLES_PER_HOT_KEY / rows)
    sample = union_all(table.select(*keys) for table in tables).sample(fraction, seed=0)
    hot_keys = (
        sample.groupBy(*keys)
        .count()
        .filter(F.col("count") >= rows * fraction)
        .select(*keys)
    )
    hot_keys, hot_key_count = spool(hot_keys)
    return hot_keys if hot_key_count else None


def fan_out_join(
    parents: DataFrame,
    children: Sequence[DataFrame],
    keys: list[str],
    hot_keys: DataFrame | None,
) -> DataFrame:
    """Left-join `parents`, which must be unique on `keys`, to each table in `children`.

    Non-skewed keys use a chain of joins that share one partitioning. Spark cannot split skewed
    partitions in such a chain or on the nullable side of an outer join, so `hot_keys` are joined
    separately: each child is padded with a null row per missing key, which allows inner joins.
    """
    if hot_keys is None:
        for child in children:
            parents = parents.join(child.hint("merge"), keys, "left")
        return parents

    non_skewed = [anti_join(table, hot_keys, keys) for table in (parents, *children)]
    skewed = semi_join(parents, hot_keys, keys)
    for child in children:
        hot_rows = semi_join(child, hot_keys, keys)
        missing_keys = anti_join(hot_keys, hot_rows.select(*keys).distinct(), keys)
        skewed = splittable_join(skewed, union_all([hot_rows, missing_keys]), keys)
    return fan_out_join(non_skewed[0], non_skewed[1:], keys, None).unionByName(skewed)
