"""General-purpose DataFrame helpers."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union tables by column name, keeping duplicates and filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def get_shape(df: DataFrame) -> DataFrame:
    """Return a single row with the table's `row_count` and `column_count`."""
    return df.agg(
        F.count("*").alias("row_count"), F.lit(len(df.columns)).alias("column_count")
    )


def merge_group(num_groups: int = 512) -> Column:
    """Return a key that buckets partitions into `num_groups` groups for a two-stage sketch merge.

    A global aggregate would send every partition's sketch to a single task.
    """
    return (F.spark_partition_id() % num_groups).alias("merge_group")


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition a scan that has fewer partitions than cores, before expensive per-row work.

    Spark splits files by size, so one well-compressed split can hold many rows. A large table
    already has enough partitions and is not shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )
