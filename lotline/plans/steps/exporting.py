"""Intermediate steps from linked points to published files, and of the legacy export refresh."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotline.operators.joins import join_with_suffixes
from lotline.plans.accounts.prior import read_prior_import
from lotline.plans.exports.addresses import street_addresses
from lotline.plans.exports.imports import (
    IMPORT_SCHEMA,
    MAIL_MERGE_SCHEMA,
    get_import_dir,
    mail_merge,
    get_mail_merge_dir,
    property_import,
)
from lotline.plans.exports.refresh import (
    KEY,
    SUFFIXES,
    add_legacy_join_key,
    read_old_and_new_exports,
)
from lotline.schemas import PARCEL_KEY
from lotline.scratch import new_scratch_path
from lotline.settings import MAIN_CITY
from lotline.sources.delimited import TAB, read_delimited
from lotline.sources.tables import read_points, read_table
from lotline.sources.versions import VersionedFolder


def street_survivors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the point and parcel kept for each city street address after deduplication."""
    parcels = read_table(spark, data_dir, "parcel")
    addresses = street_addresses(read_points(spark, data_dir), parcels, MAIN_CITY)
    return addresses.select(
        "property_street", "feed_seq", "id", "print_key", *PARCEL_KEY
    )


def known_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each address record exists in the prior import, and add its account ID."""
    features = read_table(spark, data_dir, "address_feature")
    records = features.select(F.col("id").alias("county_record_id")).distinct()
    accounts = read_prior_import(spark, data_dir).accounts()
    return records.join(accounts, "county_record_id", "left").select(
        "county_record_id",
        F.col("account_id").isNotNull().alias("is_known"),
        "account_id",
    )


def highest_account_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest account number in the prior import. New numbers are issued after it."""
    return read_prior_import(spark, data_dir).highest_number()


def import_as_written(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish today's import and read the files back as the application would."""
    output_dir = output_dir or new_scratch_path(spark, "import")
    today = date.today()
    property_import(spark, data_dir, output_dir, today)
    [path] = VersionedFolder(spark, get_import_dir(output_dir, today)).current().paths
    return read_delimited(spark, path, IMPORT_SCHEMA, TAB)


def mail_merge_as_written(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the mail merge and read the files back as a word processor would."""
    output_dir = output_dir or new_scratch_path(spark, "mail-merge")
    mail_merge(spark, data_dir, output_dir)
    [path] = VersionedFolder(spark, get_mail_merge_dir(output_dir)).current().paths
    return read_delimited(spark, path, MAIL_MERGE_SCHEMA)


def old_lines_with_new(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each old export row to all its matches in the new export, before one is selected."""
    old_export, new_export = read_old_and_new_exports(spark, data_dir)
    return join_with_suffixes(
        old_export, add_legacy_join_key(new_export), KEY, SUFFIXES
    )
