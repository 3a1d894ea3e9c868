"""Audits of the account numbers in earlier exports and the roll."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotline.functions.keys import (
    PARCEL_ACCOUNT_PREFIX,
    TAX_ACCOUNT_LENGTH,
    pad_account,
    prefixed_key,
)
from lotline.functions.text import is_full_match, coalesce_to_space
from lotline.operators.dedup import keep_first
from lotline.operators.graph import find_connected_groups
from lotline.operators.joins import splittable_join, with_group_aggregates
from lotline.plans.accounts.prior import read_prior_import
from lotline.schemas import PARCEL_KEY
from lotline.scratch import checkpoint
from lotline.sources.tables import read_archived_export, read_table


def reverse_id_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each account id, without normalizing it, to its latest record in the prior import."""
    prior_df = read_archived_export(spark, data_dir, "prior").filter(
        F.col("account_id").isNotNull()
    )
    latest_df = keep_first(prior_df, ["account_id"], [F.desc("row_seq")])
    return latest_df.select("account_id", "county_record_id")


def registry_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records with multiple accounts, and vice versa, in the prior import."""

    def build_conflict_struct(kind: str, subject_col: str, partner_col: str) -> Column:
        return F.struct(
            F.lit(kind).alias("conflict_kind"),
            F.col(subject_col).alias("subject"),
            F.col(partner_col).alias("partner"),
        )

    both_directions = F.array(
        build_conflict_struct("record", "county_record_id", "account_number"),
        build_conflict_struct("account", "account_number", "county_record_id"),
    )
    return (
        _read_record_account_pairs(spark, data_dir)
        .select(F.inline(both_directions))
        .groupBy("conflict_kind", "subject")
        .agg(
            F.count("*").alias("partners"),
            F.min("partner").alias("lowest_partner"),
            F.max("partner").alias("highest_partner"),
        )
        .filter(F.col("partners") > 1)
    )


def account_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of records linked by shared or reassigned account numbers.

    The records in a component should be repaired together.
    """
    edges = checkpoint(
        _read_record_account_pairs(spark, data_dir).toDF("member", "key")
    )
    # An account belongs to exactly one component, so it can be counted on any one of its records.
    account_counts = (
        edges.groupBy("key")
        .agg(F.min("member").alias("member"))
        .groupBy("member")
        .count()
    )
    records = checkpoint(
        find_connected_groups(edges).join(account_counts, "member", "left")
    )
    aggregates = {"group_records": F.count("*"), "group_accounts": F.sum("count")}
    return with_group_aggregates(records, ["group"], **aggregates).select(
        F.col("member").alias("county_record_id"),
        F.col("group").alias("group_id"),
        *aggregates,
    )


def parcel_account_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each parcel's padded tax account and parcel-based account id, with quality flags.

    Parcel-based ids omit the district, so they are ambiguous when districts share a parcel number.
    """
    parcels = read_table(spark, data_dir, "parcel")
    duplicate_ids = parcels.groupBy("parcel_id").count().filter(F.col("count") > 1)
    account = coalesce_to_space("account_nbr")
    return splittable_join(parcels, duplicate_ids, ["parcel_id"], "left").select(
        *PARCEL_KEY,
        account.alias("account_number"),
        pad_account(account).alias("roll_account_number"),
        is_full_match(pad_account(account), f"[0-9]{{{TAX_ACCOUNT_LENGTH}}}").alias(
            "well_formed"
        ),
        prefixed_key(PARCEL_ACCOUNT_PREFIX, F.col("parcel_id")).alias(
            "legacy_account_id"
        ),
        F.col("count").isNotNull().alias("legacy_shared"),
    )


def _read_record_account_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct (record id, account number) pairs in the prior import."""
    valid_df = read_prior_import(spark, data_dir).usable()
    return valid_df.select("county_record_id", "account_number").distinct()
