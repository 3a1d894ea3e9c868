"""Intermediate steps of the roll extract."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotline.functions.dates import format_compact_date
from lotline.plans.roll.deeds import get_latest_entries, union_ledgers
from lotline.plans.roll.extract import (
    EXTRACT_SCHEMA,
    WIDE_EXTRACT_SCHEMA,
    enrich_parcels,
    extract_rows,
    publish_extract,
)
from lotline.scratch import new_scratch_path
from lotline.sources.delimited import COMMA, read_in_line_order
from lotline.sources.tables import read_roll, read_table
from lotline.sources.versions import VersionedFolder


def roll_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current and final roll years that an extract would use."""
    max_year = F.max("roll_yr")
    assessments = read_table(spark, data_dir, "assessment")
    return assessments.agg(
        max_year.alias("current_year"), (max_year - 1).alias("final_year")
    )


def final_year_assessments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final-year assessments used by the extract."""
    roll = read_roll(spark, data_dir)
    return roll.in_year("assessment", roll.final_year)


def latest_deed_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest entries per parcel and deed ledger, including those without a book."""
    return get_latest_entries(union_ledgers(read_roll(spark, data_dir)))


def enriched_parcels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the wide extract before edit dates are exploded, with the latest one as `fmdate`."""
    parcels = enrich_parcels(read_roll(spark, data_dir), WIDE_EXTRACT_SCHEMA)
    last_edit_date = format_compact_date(F.array_max("edit_dates"))
    return parcels.withColumn("fmdate", last_edit_date).select(
        *WIDE_EXTRACT_SCHEMA.names
    )


def repeated_extract_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate extract rows and count them in `copies`.

    Their source rows differ only in columns that the extract omits.
    """
    extract = extract_rows(read_roll(spark, data_dir))
    # All other extract columns are functionally dependent on these.
    key_cols = ["swis", "parcel_id", "powner_id", "sale_date", "fmdate"]
    return (
        extract.groupBy(*key_cols)
        .agg(F.count("*").alias("copies"))
        .filter(F.col("copies") > 1)
    )


def extract_line_index(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the extract and return each record's line number, district and print key."""
    root = f"{output_dir or new_scratch_path(spark, 'extract')}/roll_extract"
    publish_extract(read_roll(spark, data_dir), root)
    [path] = VersionedFolder(spark, root).current().paths
    return read_in_line_order(spark, path, EXTRACT_SCHEMA, COMMA, ["swis", "print_key"])
