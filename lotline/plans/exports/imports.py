"""The two exports: the import file for the code-enforcement application and the mail merge."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotline.functions.dates import format_run_date
from lotline.functions.keys import pad_account
from lotline.functions.labels import (
    format_owner_label,
    owner_street,
    format_property_label,
)
from lotline.functions.text import strip
from lotline.operators.joins import splittable_join
from lotline.parallel import run_concurrently
from lotline.plans.accounts.registry import AccountRegistry, open_seeded_registry
from lotline.plans.exports.addresses import read_addresses
from lotline.schemas import LONG, struct, text
from lotline.scratch import checkpoint, new_scratch_path
from lotline.settings import MAIN_CITY, WHOLE_COUNTY, ImportSettings
from lotline.sources.delimited import TAB, publish_delimited

# Schemas for reading the two exports back.
IMPORT_SCHEMA = struct(
    **text("account_id", "county_record_id"),
    parcel_id=LONG,
    **text("print_key", "roll_account_number", "owner_last_name", "owner_first_name"),
    **text("property_street", "property_city", "property_state", "property_zip"),
    **text("owner_street", "owner_city", "owner_zip", "owner_state", "account_type"),
)
MAIL_MERGE_SCHEMA = struct(
    county_id=LONG,
    parcel_id=LONG,
    **text("account_id", "print_key", "account_number"),
    **text("property_mailing_address", "owner_mailing_address"),
)

# Address columns required by `register_addresses` and `build_import_rows`.
_IMPORT_SOURCE_COLUMNS = [
    *("feed_seq", "id", "parcel_id", "print_key", "account_number"),
    *(
        "property_street",
        "property_city",
        "property_zip",
        "owner_first_name",
        "owner_last_name",
    ),
    *("mail_st_nbr", "prefix_dir", "mail_st_rt", "own_mail_st_suff", "post_dir"),
    *("mail_city", "own_mail_state", "mail_zip"),
]


def with_account_ids(addresses: DataFrame, accounts: DataFrame) -> DataFrame:
    """Add `account_id` to each address by joining on record id."""
    account_lookup = accounts.select(
        F.col("county_record_id").alias("id"), "account_id"
    )
    return splittable_join(addresses, account_lookup, ["id"])


def register_addresses(addresses: DataFrame, registry: AccountRegistry) -> DataFrame:
    """Issue and save accounts for unregistered addresses, then add `account_id` to every row.

    Checkpoint `addresses` first, so that the registry and all exports see the same rows.
    """
    registry.issue(addresses)
    return with_account_ids(addresses, registry.read())


def build_registered_addresses(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    settings: ImportSettings = MAIN_CITY,
    columns: Sequence[str] = ("*",),
) -> DataFrame:
    """Read the addresses in `data_dir` and register them in the registry under `output_dir`.

    Spark cannot prune columns through a checkpoint, so pass `columns` if only some are needed.
    They must include `id` and `feed_seq`.
    """
    addresses, registry = run_concurrently(
        spark,
        lambda: checkpoint(read_addresses(spark, data_dir, settings).select(*columns)),
        lambda: open_seeded_registry(spark, data_dir, output_dir, settings),
    )
    return register_addresses(addresses, registry)


def build_import_rows(addresses: DataFrame, settings: ImportSettings) -> DataFrame:
    """Project registered addresses to the 16 columns that the application expects, in order."""
    return addresses.select(
        "account_id",
        F.col("id").cast("string").alias("county_record_id"),
        "parcel_id",
        "print_key",
        pad_account("account_number").alias("roll_account_number"),
        "owner_last_name",
        "owner_first_name",
        "property_street",
        "property_city",
        F.lit(settings.state).alias("property_state"),
        "property_zip",
        owner_street().alias("owner_street"),
        strip("mail_city").alias("owner_city"),
        strip("mail_zip").alias("owner_zip"),
        strip("own_mail_state").alias("owner_state"),
        F.lit(settings.account_type).alias("account_type"),
    )


def build_mail_merge_rows(addresses: DataFrame, settings: ImportSettings) -> DataFrame:
    """Project registered addresses to mail-merge rows with property and owner mailing labels."""
    return addresses.select(
        F.col("id").alias("county_id"),
        "parcel_id",
        "account_id",
        "print_key",
        "account_number",
        format_property_label(settings.state).alias("property_mailing_address"),
        format_owner_label().alias("owner_mailing_address"),
    )


def get_import_dir(output_dir: str, run_date: date) -> str:
    """Return the import directory for `run_date`. A rerun for that date supersedes its output."""
    return f"{output_dir}/property_import_{format_run_date(run_date)}"


def get_mail_merge_dir(output_dir: str) -> str:
    """Return the mail-merge directory. Each run supersedes the previous output."""
    return f"{output_dir}/mail_merge"


def publish_import(
    df: DataFrame, output_dir: str, run_date: date, settings: ImportSettings
) -> str:
    """Publish import rows as TSV files, partitioned by municipality for a county-wide import."""
    partition_cols = (
        None
        if settings.printed_city
        else {"municipality": _safe_folder_name("property_city")}
    )
    import_dir = get_import_dir(output_dir, run_date)
    return publish_delimited(df, import_dir, TAB, settings.headers, partition_cols)


def publish_mail_merge(df: DataFrame, output_dir: str, settings: ImportSettings) -> str:
    """Publish mail-merge rows as CSV so spreadsheets parse quoted multi-line fields correctly."""
    return publish_delimited(
        df, get_mail_merge_dir(output_dir), headers=settings.headers
    )


def _safe_folder_name(city_col: str) -> Column:
    """Sanitize a city name for any file system, appending a hash to avoid name collisions."""
    sanitized_name = F.substring(
        F.regexp_replace(city_col, "[^A-Za-z0-9]+", "_"), 1, 64
    )
    return F.concat_ws("-", sanitized_name, F.substring(F.sha2(city_col, 256), 1, 12))


def property_import(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date | None = None,
    settings: ImportSettings = MAIN_CITY,
) -> DataFrame:
    """Publish the property import: one row per street address, with parcel, owner and account id.

    The registry is saved before the file is written, so no published id can be lost.
    """
    output_dir = output_dir or new_scratch_path(spark, "import")
    addresses = build_registered_addresses(
        spark, data_dir, output_dir, settings, _IMPORT_SOURCE_COLUMNS
    )
    # Checkpoint so that the file write and the caller do not each recompute the account join.
    import_df = checkpoint(build_import_rows(addresses, settings))
    publish_import(import_df, output_dir, run_date or date.today(), settings)
    return import_df


def county_wide_import(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """Publish an import for all municipalities, using a single account number sequence."""
    return property_import(spark, data_dir, output_dir, run_date, WHOLE_COUNTY)


def mail_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: ImportSettings = MAIN_CITY,
) -> DataFrame:
    """Publish the mail-merge table: every imported address with its two three-line labels."""
    output_dir = output_dir or new_scratch_path(spark, "mail-merge")
    mail_merge_df = build_mail_merge_rows(
        build_registered_addresses(spark, data_dir, output_dir, settings), settings
    )
    publish_mail_merge(mail_merge_df, output_dir, settings)
    return mail_merge_df
