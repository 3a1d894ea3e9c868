"""Skew-tolerant joins, and the join used for snapshot refreshes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotline.scratch import spool

_KEY_HASH = "_key_hash"


def splittable_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join two tables so that adaptive query execution (AQE) can split hot keys across tasks.

    AQE splits a skewed join partition only if both sides come directly from a shuffle and nothing
    downstream relies on the join's partitioning. That fails in the most common case here, a lookup
    that was just grouped by the join key: Spark reuses that partitioning and leaves the hot key in
    one task. Adding the key's hash to the join keys forces a new partitioning, at the cost of one
    extra shuffle of the already aggregated lookup.

    No join hint is set, so Spark broadcasts a side only if it is small enough. Put the potentially
    skewed side on the left: outer, semi and anti joins are split on that side only.
    """
    left_types = dict(left.dtypes)
    right_types = dict(right.dtypes)
    for key in keys:
        if left_types[key] != right_types[key]:
            raise TypeError(
                f"{key} is {left_types[key]} on the left but {right_types[key]}"
            )
    key_hash = F.xxhash64(*keys)
    return (
        left.withColumn(_KEY_HASH, key_hash)
        .join(right.withColumn(_KEY_HASH, key_hash), [_KEY_HASH, *keys], how)
        .drop(_KEY_HASH)
    )


def large_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run `splittable_join` without broadcasting, for two sides that both grow with the input.

    Spark estimates size from compressed files, even after a checkpoint, and ignores growth from
    parsing or exploding. A side estimated at a few megabytes can exhaust the heap if broadcast.
    """
    return splittable_join(left, right.hint("merge"), keys, how)


def with_group_aggregates(
    rows: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add group aggregates to each row, like a window but without moving a group to a single task.

    The aggregates are materialised first so that Spark knows their size when planning the join.
    If it switched to a broadcast only after the shuffle, parallelism would still be capped at the
    number of groups. `rows` is read twice, and rows with a null key are dropped.
    """
    agg_exprs = (aggregate.alias(name) for name, aggregate in aggregates.items())
    aggregated, _ = spool(rows.groupBy(*keys).agg(*agg_exprs))
    return splittable_join(rows, aggregated, keys)


def semi_join(rows: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep rows whose key is in `other`, which should be unique on `keys`. Nulls never match."""
    return splittable_join(rows, other.select(*keys), keys, "left_semi").select(
        *rows.columns
    )


def anti_join(rows: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep rows whose key is null or not in `other`, which should be unique on `keys`."""
    return splittable_join(rows, other.select(*keys), keys, "left_anti").select(
        *rows.columns
    )


def left_join_many_to_many(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left-join two tables when the right side may also be skewed. Both sides are read twice."""
    unmatched = anti_join(left, right.select(*keys).distinct(), keys)
    return splittable_join(left, right, keys).unionByName(
        unmatched, allowMissingColumns=True
    )


def get_shared_columns(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> list[str]:
    """Return the non-key columns present on both sides, in the left side's order."""
    return [name for name in left.columns if name in right.columns and name not in keys]


def join_with_suffixes(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    suffixes: tuple[str, str],
    how: str = "left",
) -> DataFrame:
    """Join two tables, adding `suffixes` to disambiguate shared non-key columns."""
    shared_cols = get_shared_columns(left, right, keys)
    left, right = (
        side.withColumnsRenamed({name: name + suffix for name in shared_cols})
        for side, suffix in zip((left, right), suffixes)
    )
    return splittable_join(left, right, keys, how)
