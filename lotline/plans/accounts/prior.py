"""Read and validate the account ids in the prior import.

The prior import is the last file that the consuming application loaded before the registry existed.
Its rows have `row_seq` (line order), `county_record_id` and `account_id`.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotline.functions.keys import ACCOUNT_PREFIX, account_number
from lotline.operators.dedup import keep_first
from lotline.sources.delimited import read_export_file
from lotline.sources.tables import read_archived_export


class PriorImport:
    """The rows of the prior import, with `account_number` parsed from each account id."""

    def __init__(self, rows: DataFrame, prefix: str = ACCOUNT_PREFIX):
        self.rows = rows.withColumn(
            "account_number", account_number("account_id", prefix)
        )

    def usable(self) -> DataFrame:
        """Return the valid rows: those with a record id and a well-formed account id."""
        return self.rows.dropna(subset=["county_record_id", "account_number"])

    def unusable(self) -> DataFrame:
        """Return the invalid rows, with a rejection `reason` column."""
        reason = (
            F.when(F.col("county_record_id").isNull(), "no_record_id")
            .when(F.col("account_id").isNull(), "no_account_id")
            .when(F.col("account_number").isNull(), "malformed_account_id")
        )
        return self.rows.withColumn("reason", reason).dropna(subset=["reason"])

    def accounts(self) -> DataFrame:
        """Return the last valid row per record, which is the one the application kept."""
        return keep_first(self.usable(), ["county_record_id"], [F.desc("row_seq")])

    def highest_number(self) -> DataFrame:
        """Return a single row with the highest account number ever used, or 0 if there is none.

        Includes overwritten and invalid rows, because their numbers must not be reissued either.
        """
        max_number = F.coalesce(F.max("account_number"), F.lit(0))
        return self.rows.agg(max_number.alias("highest_number"))


def read_prior_import(
    spark: SparkSession, data_dir: str, prefix: str = ACCOUNT_PREFIX
) -> PriorImport:
    """Read the archived prior import from the input tables."""
    return PriorImport(read_archived_export(spark, data_dir, "prior"), prefix)


def read_import_file(
    spark: SparkSession,
    path: str,
    headers: Mapping[str, str] | None = None,
    single_lines: bool = False,
) -> DataFrame:
    """Read an import file for `PriorImport`. `headers` maps internal column names to the file's."""
    rename_map = {header: name for name, header in (headers or {}).items()}
    df = read_export_file(spark, path, single_lines=single_lines).withColumnsRenamed(
        rename_map
    )
    return df.withColumn("county_record_id", F.col("county_record_id").try_cast("long"))
