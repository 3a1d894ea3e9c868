"""Data quality checks for the address feed: schema drift, pagination and duplicates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotline.operators.json_fields import flatten_json_fields
from lotline.operators.numbering import with_row_number_in_group
from lotline.plans.feed.pull import OnMismatch, report_mismatch
from lotline.scratch import checkpoint
from lotline.settings import MAIN_CITY
from lotline.sources.features import decode_all_properties, decode_points
from lotline.sources.paged_feed import PAGE_SIZE
from lotline.sources.tables import read_points, read_table

# The service's default page size, plus a smaller one for slow connections.
PLANNED_PAGE_SIZES = (PAGE_SIZE, 500)


def feature_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten every raw feature into typed columns, keeping duplicates."""
    return decode_all_properties(read_table(spark, data_dir, "address_feature"))


def feed_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature count and first occurrence of each feed property, by JSON type.

    Compare the result with the declared schema to find fields that are being ignored.
    """
    features = read_table(spark, data_dir, "address_feature")
    fields = flatten_json_fields(features, "feed_seq", "properties")
    # Only dotted paths can be duplicated within a feature: {"A.B": 1, "A": {"B": 2}}.
    is_dotted = F.col("field_path").contains(".")
    return (
        fields.filter(~is_dotted)
        .union(fields.filter(is_dotted).distinct())
        .groupBy("field_path", "json_kind")
        .agg(F.count("*").alias("features"), F.min("feed_seq").alias("first_feed_seq"))
    )


def plan_pages(
    points: DataFrame, municipality: str, page_sizes: Sequence[int]
) -> DataFrame:
    """Compute the expected pages for the county ('all') and for one municipality ('city')."""
    city_scope = F.when(F.col("mcdname") == municipality, "city")
    scopes = F.explode(F.array_compact(F.array(F.lit("all"), city_scope))).alias(
        "scope"
    )
    numbered_points = with_row_number_in_group(
        points.select(scopes, "feed_seq", "id"),
        ["scope"],
        ["feed_seq"],
        "position",
        "total_count",
    )
    return (
        numbered_points.withColumn("page_size", F.explode(F.lit(list(page_sizes))))
        .withColumn("page_no", F.expr("(position - 1) div page_size"))
        .withColumn("page_offset", F.col("page_no") * F.col("page_size"))
        .groupBy("scope", "page_size", "page_no", "page_offset", "total_count")
        .agg(
            F.count("*").alias("row_count"),
            F.min_by("id", "position").alias("first_id"),
            F.max_by("id", "position").alias("last_id"),
        )
    )


def feed_page_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the feed into ordered pages, with row counts and boundary ids for validation."""
    return plan_pages(
        read_points(spark, data_dir), MAIN_CITY.municipality, PLANNED_PAGE_SIZES
    )


def reconcile_deliveries(features: DataFrame, on_mismatch: OnMismatch) -> DataFrame:
    """Reconcile loaded row counts with distinct record counts per municipality.

    Each record should arrive exactly once. In 'fail' mode, duplicates raise an error instead of
    returning the report, so this can be used as a quality gate before publishing.
    """
    hashed_features = features.withColumn(
        "digest", F.coalesce(F.sha2("properties", 256), F.lit(""))
    )
    record_stats = (
        decode_points(hashed_features)
        .groupBy("mcdname", "id")
        .agg(
            F.count("*").alias("rows"),
            (F.min("digest") != F.max("digest")).alias("changed"),
        )
    )
    report = checkpoint(
        record_stats.groupBy("mcdname")
        .agg(
            F.count("*").alias("expected"),
            F.sum("rows").alias("loaded"),
            F.count_if(F.col("rows") > 1).alias("repeated_ids"),
            F.count_if("changed").alias("changed_ids"),
        )
        .withColumn("ok", F.col("loaded") == F.col("expected"))
    )
    expected_count, loaded_count = report.agg(
        F.sum("expected"), F.sum("loaded")
    ).first()
    if loaded_count != expected_count:
        report_mismatch(
            f"loaded {loaded_count} rows for {expected_count} records", on_mismatch
        )
    return report


def feed_count_reconcile(
    spark: SparkSession, data_dir: str, on_mismatch: str = "warn"
) -> DataFrame:
    """Reconcile row and record counts per municipality; duplicates warn, or raise with 'fail'."""
    return reconcile_deliveries(
        read_table(spark, data_dir, "address_feature"), on_mismatch
    )
