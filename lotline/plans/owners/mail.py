"""Owner mailing addresses and deliverability checks."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotline.functions import labels
from lotline.functions.text import is_blank, is_full_match, strip, normalise_text
from lotline.operators.tables import merge_group
from lotline.plans.roll.ownership import join_parcels_to_current_owner
from lotline.schemas import OWNER_KEY
from lotline.sources.tables import read_roll, read_table

# Minimum share of owner records for an address to be reported.
FREQUENT_SHARE = 0.0015

# With this many counters, the error in an address's count is under 0.03% of all records.
TRACKED_ADDRESSES = 10_000


def owner_mailing_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the display name, street line, locality line and mailing label for every owner."""
    return read_table(spark, data_dir, "roll_owner").select(
        *OWNER_KEY,
        labels.owner_name().alias("owner_name"),
        labels.suffix_repeated("mail_st_rt", "own_mail_st_suff").alias(
            "suffix_repeated"
        ),
        labels.owner_street().alias("owner_street"),
        labels.locality_line().alias("locality_line"),
        labels.label("owner_name", "owner_street", "locality_line").alias(
            "mailing_block"
        ),
    )


def undeliverable_owner_mail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return parcels whose owner mailing label is undeliverable, with the first failed check."""
    reason = (
        F.when(F.col("owner_id").isNull(), "no_owner")
        .when(is_blank("owner_last_name"), "no_name")
        .when(is_blank("mail_st_rt") & ~is_blank("po_box"), "po_box_only")
        .when(is_blank("mail_st_rt"), "no_street")
        .when(is_blank("mail_city"), "no_city")
        .when(~is_full_match(strip("own_mail_state"), "[A-Za-z]{2}"), "bad_state")
        .when(~is_full_match(strip("mail_zip"), "[0-9]{5}(-?[0-9]{4})?"), "bad_zip")
    )
    return (
        join_parcels_to_current_owner(read_roll(spark, data_dir), "left")
        .select(*OWNER_KEY, reason.alias("reason"))
        .filter(F.col("reason").isNotNull())
    )


def absentee_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each parcel's owner as resident or absentee by comparing mail and site streets."""
    mail_street = F.when(~is_blank("mail_st_rt"), normalise_text(labels.owner_street()))
    site_street = F.when(
        ~is_blank("loc_st_name"), normalise_text(labels.format_parcel_street())
    )
    is_resident = F.col("mail_street") == F.col("site_street")
    occupancy = (
        F.when(is_resident, "resident")
        .when(~is_resident, "absentee")
        .otherwise("unknown")
    )
    return (
        join_parcels_to_current_owner(read_roll(spark, data_dir))
        .select(
            *OWNER_KEY,
            mail_street.alias("mail_street"),
            site_street.alias("site_street"),
        )
        .withColumn("occupancy", occupancy)
    )


def approx_frequent_mail_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent owner mailing addresses using a frequent-items sketch.

    Each task reduces its rows to one fixed-size sketch, so the addresses are never shuffled.
    """
    address_parts = labels.normalise_mail_address()
    # Normalized text contains no tabs, so a tab is a safe delimiter for the address parts.
    addresses = (
        read_table(spark, data_dir, "roll_owner")
        .withColumns(address_parts)
        .dropna(subset=list(address_parts))
        .select(F.concat_ws("\t", *address_parts).alias("address"))
    )
    k = 2 * math.ceil(1 / FREQUENT_SHARE)
    sketch = F.expr(f"approx_top_k_accumulate(address, {TRACKED_ADDRESSES})")
    merged_sketch = f"approx_top_k_combine(sketch, {TRACKED_ADDRESSES})"
    top_k = F.expr(f"approx_top_k_estimate({merged_sketch}, {k})")
    return (
        addresses.groupBy(merge_group())
        .agg(sketch.alias("sketch"), F.count("*").alias("records"))
        # Group by a constant so empty input yields no rows rather than estimating without a sketch.
        .groupBy(F.lit(True))
        .agg(top_k.alias("top"), F.sum("records").alias("records"))
        .select("records", F.inline("top"))
        .filter(F.col("count") >= FREQUENT_SHARE * F.col("records"))
        .select(
            *(
                F.split("item", "\t")[i].alias(name)
                for i, name in enumerate(address_parts)
            ),
            F.col("count").alias("owner_rows"),
        )
    )
