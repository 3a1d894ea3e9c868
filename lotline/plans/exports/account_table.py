"""Diff and upsert new imports against the consuming application's account table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotline.operators.dedup import keep_first
from lotline.parallel import run_concurrently
from lotline.plans.accounts.prior import PriorImport, read_prior_import
from lotline.plans.accounts.registry import ACCOUNTS_SCHEMA, assign_new_accounts
from lotline.plans.exports.addresses import read_addresses
from lotline.plans.exports.imports import build_registered_addresses, with_account_ids
from lotline.schemas import BOOLEAN, LONG, struct, text
from lotline.scratch import checkpoint, new_scratch_path
from lotline.sources.stored import KeyedTable

RECORD_ID_COLUMN = "county_record_id"
DETAIL_COLUMNS = ["parcel_id", "print_key", "owner_last_name", "owner_first_name"]
_SIDES = ("old", "new")

ACCOUNT_TABLE_SCHEMA = struct(
    county_record_id=LONG, **text("account_id", *DETAIL_COLUMNS), is_active=BOOLEAN
)


def get_prior_records(prior: PriorImport) -> DataFrame:
    """Return the account id and detail columns of each record in the prior import."""
    return prior.accounts().select(RECORD_ID_COLUMN, "account_id", *DETAIL_COLUMNS)


def get_imported_records(addresses: DataFrame) -> DataFrame:
    """Return the account id and detail columns of each record's first registered address."""
    return (
        keep_first(addresses, ["id"], ["feed_seq"])
        .withColumns(
            {
                RECORD_ID_COLUMN: F.col("id"),
                "parcel_id": F.col("parcel_id").cast("string"),
            }
        )
        .select(RECORD_ID_COLUMN, "account_id", *DETAIL_COLUMNS)
    )


def compare_records(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the records added, removed or changed in `new_df`, with their old and new values."""
    old_row, new_row = F.col("old"), F.col("new")
    change_kind = (
        F.when(old_row.isNull(), "added")
        .when(new_row.isNull(), "removed")
        .when(
            old_row.dropFields("account_id") != new_row.dropFields("account_id"),
            "changed",
        )
    )
    detail_cols = (
        F.col(side)[name].alias(f"{side}_{name}")
        for name in DETAIL_COLUMNS
        for side in _SIDES
    )
    account_id = F.coalesce(old_row["account_id"], new_row["account_id"]).alias(
        "account_id"
    )
    return (
        _full_outer_join_records(old_df, new_df)
        .select(
            RECORD_ID_COLUMN, change_kind.alias("change_kind"), account_id, *detail_cols
        )
        .filter(F.col("change_kind").isNotNull())
    )


def upsert_import(table: KeyedTable, records: DataFrame) -> None:
    """Update existing records, insert new ones and mark those missing from the import inactive.

    Only changed rows are written, and they are committed atomically.
    """
    old_row, new_row = F.col("old"), F.col("new")
    imported_row = new_row.withField(
        "account_id", F.coalesce(old_row["account_id"], new_row["account_id"])
    )
    merged_row = F.coalesce(
        imported_row.withField("is_active", F.lit(True)),
        old_row.withField("is_active", F.lit(False)),
    )
    table.upsert(
        _full_outer_join_records(table.read(), records)
        .withColumn("merged", merged_row)
        .filter(~F.col("merged").eqNullSafe(old_row))
        .select(RECORD_ID_COLUMN, "merged.*")
    )


def _full_outer_join_records(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Full outer join on record id, nesting the other columns in `old` and `new` structs."""
    old_df, new_df = (
        df.select(
            RECORD_ID_COLUMN, F.struct(*df.drop(RECORD_ID_COLUMN).columns).alias(side)
        )
        for df, side in zip((old_df, new_df), _SIDES)
    )
    return old_df.join(new_df, RECORD_ID_COLUMN, "full")


def import_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview what a new import would add, remove and change, without issuing any accounts."""
    prior = read_prior_import(spark, data_dir)
    addresses, existing_accounts, highest_number = run_concurrently(
        spark,
        lambda: checkpoint(
            read_addresses(spark, data_dir).select("feed_seq", "id", *DETAIL_COLUMNS)
        ),
        lambda: checkpoint(prior.accounts()),
        lambda: prior.highest_number().first()[0],
    )
    accounts = existing_accounts.select(*ACCOUNTS_SCHEMA.names).union(
        assign_new_accounts(addresses, existing_accounts, highest_number)
    )
    return compare_records(
        existing_accounts.select(RECORD_ID_COLUMN, "account_id", *DETAIL_COLUMNS),
        get_imported_records(with_account_ids(addresses, accounts)),
    )


def account_table_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert a new import into the stored account table, which is seeded from the prior import."""
    output_dir = output_dir or new_scratch_path(spark, "account-table")
    table = KeyedTable(
        spark, f"{output_dir}/account_table", ACCOUNT_TABLE_SCHEMA, [RECORD_ID_COLUMN]
    )
    if not table.exists():
        records = get_prior_records(read_prior_import(spark, data_dir))
        table.replace(records.withColumn("is_active", F.lit(True)))
    columns = ["feed_seq", "id", *DETAIL_COLUMNS]
    addresses = build_registered_addresses(spark, data_dir, output_dir, columns=columns)
    upsert_import(table, get_imported_records(addresses))
    return table.read()
