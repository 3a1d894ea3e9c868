"""Prepare a mailing: one letter per owner, and a label sample for manual review before printing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotline.functions.labels import format_owner_label, format_property_label
from lotline.functions.text import is_blank
from lotline.operators.dedup import top_n_per_group
from lotline.operators.numbering import with_row_number_in_group
from lotline.plans.exports.addresses import read_addresses
from lotline.scratch import checkpoint
from lotline.settings import MAIN_CITY

STREETS_PER_SHEET = 25
SAMPLE_PER_DISTRICT = 20


def bundle_streets(letters: DataFrame, per_sheet: int = STREETS_PER_SHEET) -> DataFrame:
    """Paginate the sorted `property_street` values of each `owner_mailing_address` into sheets.

    Each collected list is bounded by `per_sheet`, regardless of how many properties an owner has.
    """
    owner_col = "owner_mailing_address"
    numbered_df = with_row_number_in_group(
        letters, [owner_col], ["property_street"], "position", "total_streets"
    )
    streets = F.sort_array(F.collect_list("property_street"))
    return (
        numbered_df.withColumn(
            "sheet_no", F.ceil(F.col("position") / per_sheet).cast("int")
        )
        .groupBy(owner_col, "sheet_no")
        .agg(
            F.array_join(streets, "\n").alias("street_list"),
            F.count("*").cast("int").alias("sheet_streets"),
            F.max("total_streets").alias("total_streets"),
        )
    )


def owner_letter_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one letter per owner label, listing all their properties at up to 25 per sheet."""
    letters = read_addresses(spark, data_dir).select(
        format_owner_label().alias("owner_mailing_address"), "property_street"
    )
    return bundle_streets(
        checkpoint(letters).filter(~is_blank("owner_mailing_address"))
    )


def review_sample(
    spark: SparkSession, data_dir: str, size: int = SAMPLE_PER_DISTRICT
) -> DataFrame:
    """Return a deterministic sample of mailing labels, stratified by district."""
    addresses = checkpoint(read_addresses(spark, data_dir))
    district_counts = addresses.groupBy("swis").agg(F.count("*").alias("district_rows"))
    sample_df = top_n_per_group(
        addresses, ["swis"], [F.sha2("property_street", 256)], size, "sample_no"
    )
    return sample_df.join(district_counts, "swis").select(
        "swis",
        "sample_no",
        "district_rows",
        "property_street",
        format_property_label(MAIN_CITY.state).alias("property_mailing_address"),
        format_owner_label().alias("owner_mailing_address"),
    )
