"""Deliver the exports to the consuming application and map legacy accounts to current ones."""

from collections.abc import Mapping
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotline.functions.keys import PARCEL_ACCOUNT_PREFIX, account_number, prefixed_key
from lotline.functions.text import is_blank
from lotline.operators.joins import left_join_many_to_many, splittable_join
from lotline.parallel import run_concurrently
from lotline.plans.exports.imports import build_registered_addresses
from lotline.plans.exports.refresh import parcel_renumber_chains
from lotline.plans.exports.run import publish_exports
from lotline.scratch import checkpoint, new_scratch_path
from lotline.settings import MAIN_CITY
from lotline.sources.stored import publish_table
from lotline.sources.tables import read_archived_export, read_table

DELIVERED = "delivered"

# Maps internal column names to the headers that the code-enforcement application expects.
CONSUMER_HEADERS = {"account_id": "consumer_account_number"}


def with_delivery_verdicts(
    addresses: DataFrame, id_prefix: str = MAIN_CITY.id_prefix
) -> DataFrame:
    """Add a `verdict` to each registered address: 'blank_street', 'shared_account' or 'delivered'.

    The consumer keys cases by account number, so all addresses that share a number are rejected.
    """
    has_street = ~is_blank("property_street")
    number = F.when(has_street, account_number("account_id", id_prefix))
    numbered_df = checkpoint(addresses.withColumn("_number", number))
    duplicate_numbers = (
        numbered_df.groupBy("_number").count().filter(F.col("count") > 1)
    )
    verdict = F.when(~has_street, "blank_street").when(
        F.col("count") > 1, "shared_account"
    )
    return splittable_join(numbered_df, duplicate_numbers, ["_number"], "left").select(
        *addresses.columns, verdict.otherwise(DELIVERED).alias("verdict")
    )


def export_handover(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date | None = None,
    headers: Mapping[str, str] = CONSUMER_HEADERS,
) -> DataFrame:
    """Publish both exports with the consumer's column names, quarantining rows it cannot load.

    The registry is saved first. Quarantined addresses keep their account ids and are published to
    `held_back` with their verdict. Returns the verdict for every address.
    """
    output_dir = output_dir or new_scratch_path(spark, "handover")
    settings = replace(MAIN_CITY, headers=headers)
    validated_df = checkpoint(
        with_delivery_verdicts(
            build_registered_addresses(spark, data_dir, output_dir, settings)
        )
    )
    is_valid = F.col("verdict") == DELIVERED
    publish_table(validated_df.filter(~is_valid), f"{output_dir}/held_back")
    publish_exports(
        validated_df.filter(is_valid), output_dir, run_date or date.today(), settings
    )
    record_id = F.col("id").cast("string").alias("county_record_id")
    report = validated_df.select("account_id", record_id, "property_street", "verdict")
    return report.withColumnsRenamed(dict(headers))


def legacy_account_crosswalk(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Map the original import's parcel-based accounts to current ones, following renumberings.

    Legacy account ids omit the district, so a parcel number used in several is 'ambiguous'.
    """
    output_dir = output_dir or new_scratch_path(spark, "crosswalk")
    addresses, chains = run_concurrently(
        spark,
        lambda: build_registered_addresses(spark, data_dir, output_dir),
        lambda: parcel_renumber_chains(spark, data_dir),
    )
    raw_id = F.col("parcel_id")
    parsed_id = F.col("parcel_id").try_cast("long")
    old_parcel_ids = (
        read_archived_export(spark, data_dir, "old")
        .select("parcel_id")
        .dropna()
        .distinct()
    )
    legacy_df = old_parcel_ids.select(
        prefixed_key(PARCEL_ACCOUNT_PREFIX, raw_id).alias("legacy_account_id"),
        F.when(parsed_id.cast("string") == raw_id, parsed_id).alias("parcel_id_old"),
    )
    unchanged_id = F.when(F.col("circular").isNull(), F.col("parcel_id_old"))
    legacy_df = splittable_join(
        legacy_df, chains, ["parcel_id_old"], "left"
    ).withColumn("parcel_id", unchanged_id.otherwise(F.col("final_parcel_id")))

    district_counts = read_table(spark, data_dir, "parcel").groupBy("parcel_id").count()
    legacy_df = splittable_join(
        legacy_df, district_counts.filter(F.col("count") > 1), ["parcel_id"], "left"
    )
    imported_df = addresses.select("parcel_id", "account_id", "property_street")
    status = (
        F.when(F.col("parcel_id_old").isNull(), "malformed")
        .when(F.col("circular"), "circular")
        .when(F.col("account_id").isNull(), "not_imported")
        .when(F.col("count") > 1, "ambiguous")
        .otherwise("mapped")
    )
    return left_join_many_to_many(
        checkpoint(legacy_df), checkpoint(imported_df), ["parcel_id"]
    ).select(
        "legacy_account_id",
        F.col("parcel_id").alias("current_parcel_id"),
        "account_id",
        "property_street",
        status.alias("status"),
    )
