"""Readers for the input tables, each stored as `<name>.parquet` in a data directory."""

from collections.abc import Callable
from functools import cache, cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotline.operators.joins import semi_join
from lotline.schemas import EXPORT_FILES, PARCEL_KEY, TABLES
from lotline.sources.features import decode_points


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(f"{data_dir}/{name}.parquet")


def read_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the address features and flatten them into points."""
    return decode_points(read_table(spark, data_dir, "address_feature"))


def read_archived_export(
    spark: SparkSession, data_dir: str, export_file: str
) -> DataFrame:
    """Read an archived export with that file's columns and its row order in `row_seq`."""
    df = read_table(spark, data_dir, "export_row").filter(
        F.col("export_file") == export_file
    )
    return df.select("row_seq", *EXPORT_FILES[export_file].names)


class Roll:
    """Storage-independent access to the ten tables of an assessment roll and its roll years.

    `table` loads a table by name and is called once per table. `year` is either a pinned current
    roll year or a function that returns it; it defaults to the latest assessment year.
    """

    def __init__(
        self,
        table: Callable[[str], DataFrame],
        year: int | Callable[[], int | None] | None = None,
    ):
        self.table = cache(table)
        self._year = year

    @property
    def pinned_year(self) -> int | None:
        """The current year if the caller pinned one, otherwise None. Does not read any table."""
        return None if callable(self._year) else self._year

    @cached_property
    def current_year(self) -> int | None:
        """The roll year in progress, as a plain integer so that every scan can be pruned by it."""
        if self._year is None:
            return self.table("assessment").agg(F.max("roll_yr")).first()[0]
        return self._year() if callable(self._year) else self._year

    @property
    def final_year(self) -> int | None:
        """The last closed roll year (`current_year - 1`), whether or not it has rows."""
        return None if self.current_year is None else self.current_year - 1

    def in_year(self, name: str, year: int | None) -> DataFrame:
        """Filter a year-versioned table to `year`. None (an empty roll's year) matches no rows."""
        return self.table(name).filter(F.col("roll_yr") == F.lit(year))

    def restricted_to(self, parcels: DataFrame) -> "Roll":
        """Return a roll filtered to `parcels` that keeps the full roll's years."""
        return Roll(
            lambda name: semi_join(self.table(name), parcels, PARCEL_KEY),
            self.current_year,
        )


def read_roll(spark: SparkSession, data_dir: str, year: int | None = None) -> Roll:
    """Return a `Roll` backed by the tables in `data_dir`."""
    return Roll(partial(read_table, spark, data_dir), year)
