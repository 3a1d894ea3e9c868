"""Deduplication and top-N selection, always based on explicit columns and never storage order."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotline.functions.text import ColumnOrName
from lotline.operators.joins import large_join


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `n` rows of each group, numbered from 1 in `rank_col`.

    Spark pushes the limit into each map task (a partial WindowGroupLimit), so at most `n` rows per
    group and task are shuffled and no single task receives all rows of a hot key.
    """
    max_n = int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    if n > max_n:
        raise ValueError(
            f"Spark limits groups before the shuffle only up to {max_n} rows"
        )
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)


def keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Deduplicate on `keys`, keeping the first row by `order_by`. Null keys form one group."""
    return top_n_per_group(df, keys, order_by, 1, "_rank").drop("_rank")


def keep_latest(df: DataFrame, keys: Sequence[str], version_col: str) -> DataFrame:
    """Keep all rows with each key's highest version. Rows with a null key or version are dropped.

    Ties are kept and may be arbitrarily large, so this uses a join instead of a ranking window.
    """
    latest_versions = df.groupBy(*keys).agg(F.max(version_col).alias(version_col))
    # A semi join would be pushed into every branch of a union, duplicating the aggregate.
    return large_join(df, latest_versions, [*keys, version_col]).select(*df.columns)
