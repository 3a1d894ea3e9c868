"""Intermediate steps of the address feed ingestion."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotline.operators.numbering import with_row_number
from lotline.settings import MAIN_CITY
from lotline.sources.paged_feed import PAGE_SIZE
from lotline.sources.tables import read_points, read_table


def expected_pull_sizes(
    spark: SparkSession, data_dir: str, municipality: str = MAIN_CITY.municipality
) -> DataFrame:
    """Return the expected feature and page counts, with and without the municipality filter."""
    counts = read_points(spark, data_dir).agg(
        F.count("*").alias("all"),
        F.count_if(F.col("mcdname") == municipality).alias("city"),
    )
    counts_by_scope = counts.unpivot([], counts.columns, "scope", "features")
    return counts_by_scope.withColumn("pages", F.ceil(F.col("features") / PAGE_SIZE))


def feature_page_places(
    spark: SparkSession, data_dir: str, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Return each feature's page offset and index within its page, so it can be refetched.

    Positions refer to the county-wide feed paginated by id.
    """
    features = read_table(spark, data_dir, "address_feature").select("id", "feed_seq")
    row_index = F.col("position") - 1
    offset = F.floor(row_index / page_size) * page_size
    return with_row_number(features, features.columns, "position").select(
        *features.columns,
        offset.alias("page_offset"),
        (row_index - offset).alias("place")
    )
