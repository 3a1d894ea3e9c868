"""Tests that distributed row numbering matches a local sort."""

import random

import pytest
from pyspark.sql import functions as F

from lotline.operators.numbering import with_row_number, with_row_number_in_group
from tests.support import to_multiset, configured, get_physical_plan, table

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.mark.parametrize("partitions", [1, 7])
def test_row_numbers_are_independent_of_partitioning(spark, partitions):
    values = [
        *random.Random(1).sample(range(-(10**6), 10**6), 2_000),
        2**63 - 1,
        -(2**63),
    ]
    df = table(spark, "value long", [(value,) for value in values]).repartition(
        partitions
    )
    with configured(spark, NO_COALESCE_CONF | {"spark.sql.shuffle.partitions": "12"}):
        numbered_df = with_row_number(df, ["value"], "position")
    assert to_multiset(numbered_df) == to_multiset(
        (value, i) for i, value in enumerate(sorted(values), 1)
    )
    assert "SinglePartition" not in get_physical_plan(numbered_df)


def test_numbers_skewed_group_across_partitions(spark):
    groups = {
        "": ["é", "z", "", "🏠", "～"],
        "hot": [f"{n} Elm" for n in range(900)],
        "z": ["x"],
    }
    rows = [(group, text) for group, texts in groups.items() for text in texts]
    with configured(spark, NO_COALESCE_CONF):
        numbered_df = with_row_number_in_group(
            table(spark, "owner string, text string", rows),
            ["owner"],
            ["text"],
            "at",
            "size",
        )
    assert to_multiset(numbered_df) == to_multiset(
        (group, text, i, len(texts))
        for group, texts in groups.items()
        for i, text in enumerate(sorted(texts), 1)
    )


def test_parallelism_is_not_limited_by_group_count(spark):
    df = spark.range(200_000).withColumn("half", F.col("id") < 100_000)
    low_threshold_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "20k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "10k",
    }
    with configured(spark, low_threshold_conf):
        numbered_df = with_row_number_in_group(df, ["half"], ["id"], "at", "size")
        result_pdf = numbered_df.withColumn("task", F.spark_partition_id()).toPandas()
    assert result_pdf.task.value_counts().max() <= 60_000


def test_empty_input_returns_no_rows(spark):
    assert (
        with_row_number(table(spark, "value long", []), ["value"], "position").collect()
        == []
    )
