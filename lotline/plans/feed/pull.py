"""Ingest address points into a snapshot, checking completeness before publishing."""

import logging
from typing import Literal

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from lotline.schemas import LONG
from lotline.sources.features import (
    POINT_SCHEMA,
    decode_points,
    explode_pages,
    filter_by_municipality,
)
from lotline.sources.paged_feed import Feed, FeedError
from lotline.sources.stored import StoredTable

log = logging.getLogger(__name__)

OnMismatch = Literal["fail", "warn"]

ADDRESS_SNAPSHOT = StructType([StructField("page_offset", LONG), *POINT_SCHEMA.fields])


def address_snapshot(spark: SparkSession, root: str) -> StoredTable:
    """Return the address snapshot table at `root`, with one row per ingested feature."""
    return StoredTable(spark, root, ADDRESS_SNAPSHOT)


def report_mismatch(message: str, on_mismatch: OnMismatch) -> None:
    """Log a source mismatch in 'warn' mode; otherwise raise `FeedError`."""
    if on_mismatch != "warn":
        raise FeedError(message)
    log.warning(message)


def pull_addresses(
    feed: Feed,
    snapshot: StoredTable,
    municipality: str | None,
    on_mismatch: OnMismatch = "fail",
) -> None:
    """Fetch all pages for one municipality, or the whole county, and publish them to `snapshot`.

    The feed's count is requested once. The written rows are validated per page before publishing,
    so a failed pull publishes nothing and is safe to retry.
    """
    spark = snapshot.spark
    expected_count = feed.count(spark, municipality)
    points = decode_points(
        explode_pages(feed.pages(spark, municipality, expected_count))
    )
    snapshot.replace(
        points,
        lambda written_rows: check_pages(
            written_rows, feed.page_size, expected_count, on_mismatch
        ),
        municipality=municipality,
    )


def check_pages(
    features: DataFrame,
    page_size: int,
    expected_count: int,
    on_mismatch: OnMismatch = "fail",
) -> None:
    """Report a mismatch if the row count of any `page_offset`, or the total, is not as expected."""
    expected_page_size = F.least(
        F.lit(page_size), expected_count - F.col("page_offset")
    )
    invalid_offset = F.when(F.col("count") != expected_page_size, F.col("page_offset"))
    page_counts = features.groupBy("page_offset").count()
    loaded_count, first_invalid_offset = page_counts.agg(
        F.sum("count"), F.min(invalid_offset)
    ).first()
    if first_invalid_offset is not None:
        message = f"the page at offset {first_invalid_offset} has the wrong number of features"
        report_mismatch(
            f"{message}; loaded {loaded_count} of {expected_count}", on_mismatch
        )
    else:
        _check_count(expected_count, loaded_count or 0, on_mismatch)


def load_addresses(
    features: DataFrame, snapshot: StoredTable, municipality: str | None
) -> None:
    """Publish a snapshot like `pull_addresses`, but from an unpaginated DataFrame of features."""
    points = filter_by_municipality(decode_points(features), municipality)
    observation = Observation()
    points = points.observe(observation, F.count("*").alias("rows"))
    snapshot.replace(
        points.withColumn("page_offset", F.lit(None).cast(LONG)),
        lambda written_rows: _check_count(
            observation.get["rows"], written_rows.count(), "fail"
        ),
        municipality=municipality,
    )


def _check_count(
    expected_count: int, loaded_count: int, on_mismatch: OnMismatch
) -> None:
    if loaded_count != expected_count:
        report_mismatch(
            f"loaded {loaded_count} of {expected_count} announced features", on_mismatch
        )
