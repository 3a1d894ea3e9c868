"""Tests for caching address features loaded from a table."""

import pytest
from pyspark.sql import functions as F

from lotline.plans.feed.pull import address_snapshot, load_addresses
from lotline.sources.paged_feed import FeedError
from lotline.sources.tables import read_table


def test_features_are_decoded_once(spark, odd_county, tmp_path):
    features_df = read_table(spark, odd_county, "address_feature")
    read_count = spark.sparkContext.accumulator(0)

    def track_read(properties):
        read_count.add(1)
        return properties

    instrumented_df = features_df.withColumn(
        "properties", F.udf(track_read).asNondeterministic()("properties")
    )
    load_addresses(instrumented_df, address_snapshot(spark, str(tmp_path)), "MAIN CITY")
    assert read_count.value == features_df.count()


def test_snapshot_is_not_published_on_row_count_mismatch(
    spark, odd_county, tmp_path, monkeypatch
):
    snapshot = address_snapshot(spark, str(tmp_path))
    original_scan = snapshot.scan
    monkeypatch.setattr(snapshot, "scan", lambda parts: original_scan(parts).limit(1))
    with pytest.raises(FeedError, match="loaded 1 of"):
        load_addresses(read_table(spark, odd_county, "address_feature"), snapshot, None)
    assert not snapshot.exists()
