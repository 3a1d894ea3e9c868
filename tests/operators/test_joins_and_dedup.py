"""Tests for correctness and skew handling in the join and deduplication operators."""

import pytest
from pyspark.sql import functions as F

from lotline.operators.dedup import keep_first, keep_latest, top_n_per_group
from lotline.operators.fan_out import find_hot_keys, fan_out_join
from lotline.operators.joins import (
    splittable_join,
    join_with_suffixes,
    semi_join,
    anti_join,
)
from tests.support import to_multiset, configured, get_physical_plan, table

# Scale the AQE partition size thresholds down to the test data and disable broadcast joins.
LARGE_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "50k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


@pytest.fixture
def hot_rows(spark):
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    return spark.range(0, 90_000, 1, 12).select(
        key.alias("key"), F.md5(F.hex("id")).alias("load")
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_splittable_join_splits_hot_key_across_tasks(spark, hot_rows, how):
    lookup_df = hot_rows.groupBy("key").count()

    def get_max_hot_rows_per_task(joined_df):
        result_pdf = joined_df.withColumn("task", F.spark_partition_id()).toPandas()
        assert len(result_pdf) == 90_000
        return result_pdf[result_pdf.key == 0].task.value_counts().max()

    with configured(spark, LARGE_JOIN_CONF):
        assert get_max_hot_rows_per_task(hot_rows.join(lookup_df, "key", how)) == 30_000
        assert (
            get_max_hot_rows_per_task(
                splittable_join(hot_rows, lookup_df, ["key"], how)
            )
            <= 5_000
        )


def test_splittable_join_splits_hot_key_when_lookup_is_empty(spark, hot_rows):
    lookup_df = hot_rows.groupBy("key").count().where("count = 0")
    with configured(spark, LARGE_JOIN_CONF):
        joined_df = splittable_join(hot_rows, lookup_df, ["key"], "left")
        result_pdf = joined_df.withColumn("task", F.spark_partition_id()).toPandas()
    assert result_pdf[result_pdf.key == 0].task.value_counts().max() <= 5_000


def test_rejects_mismatched_join_key_types(spark):
    with pytest.raises(TypeError):
        splittable_join(
            table(spark, "key int", []), table(spark, "key long", []), ["key"]
        )


def test_null_keys_never_match(spark):
    df = table(spark, "value string, key int", [("a", 1), ("b", 2), ("c", None)])
    keys_df = table(spark, "key int", [(1,), (None,)])
    assert to_multiset(semi_join(df, keys_df, ["key"])) == to_multiset([("a", 1)])
    assert to_multiset(anti_join(df, keys_df, ["key"])) == to_multiset(
        [("b", 2), ("c", None)]
    )


def test_join_suffixes_only_overlapping_columns(spark):
    left_df = table(
        spark, "key int, name string, note string", [(1, "a", "x"), (2, "b", "y")]
    )
    right_df = table(spark, "key int, name string", [(1, "c")])
    joined_df = join_with_suffixes(left_df, right_df, ["key"], ("_old", "_new"))
    assert joined_df.columns == ["key", "name_old", "note", "name_new"]
    assert to_multiset(joined_df) == to_multiset(
        [(1, "a", "x", "c"), (2, "b", "y", None)]
    )


def test_keep_first_treats_null_keys_as_one_group(spark):
    df = table(spark, "key string, seq int", [("a", 2), ("a", 1), (None, 4), (None, 3)])
    assert to_multiset(keep_first(df, ["key"], ["seq"])) == to_multiset(
        [("a", 1), (None, 3)]
    )


def test_window_group_limit_is_applied_before_shuffle(hot_rows):
    for limited_df in (
        keep_first(hot_rows, ["key"], ["load"]),
        top_n_per_group(hot_rows, ["key"], ["load"], 20, "rank"),
    ):
        pre_shuffle_plan = get_physical_plan(limited_df).partition(
            "Exchange hashpartitioning"
        )[2]
        assert "WindowGroupLimit" in pre_shuffle_plan


def test_top_n_rejects_limit_too_large_for_pushdown(hot_rows):
    with pytest.raises(ValueError):
        top_n_per_group(hot_rows, ["key"], ["load"], 1_000_000, "rank")


def test_keep_latest_keeps_ties_and_ignores_null_versions(spark):
    rows = [(1, 2, "B1"), (1, 2, "B2"), (1, 1, "B0"), (1, None, "B9"), (2, None, "B1")]
    df = table(spark, "key int, counter int, book string", rows)
    assert to_multiset(keep_latest(df, ["key"], "counter")) == to_multiset(rows[:2])


def test_fan_out_join_splits_hot_key_without_changing_results(spark, hot_rows):
    parent_df = spark.range(100).toDF("key")
    child_dfs = [
        table(spark, "key long, deed string", [(1, "a"), (1, "b"), (2, None)]),
        hot_rows,
    ]
    assert find_hot_keys(child_dfs, ["key"], rows=500_000) is None
    hot_keys_df = find_hot_keys(child_dfs, ["key"], rows=10_000)
    assert hot_keys_df.collect() == [(0,)]

    with configured(spark, LARGE_JOIN_CONF):
        joined_df = fan_out_join(parent_df, child_dfs, ["key"], hot_keys_df)
        result_pdf = joined_df.withColumn("task", F.spark_partition_id()).toPandas()
    assert result_pdf.task.value_counts().max() <= 5_000
    assert to_multiset(joined_df) == to_multiset(
        fan_out_join(parent_df, child_dfs, ["key"], None)
    )
