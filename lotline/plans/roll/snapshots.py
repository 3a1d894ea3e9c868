"""Persisted snapshots of the roll and their incremental refresh."""

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lotline.plans.roll.extract import EXTRACT_SCHEMA, extract_rows
from lotline.schemas import LOCAL_TIME, PARCEL_KEY
from lotline.scratch import new_scratch_path, spool
from lotline.sources import files
from lotline.sources.delimited import publish_delimited, read_delimited
from lotline.sources.stored import KeyedTable
from lotline.sources.tables import Roll, read_roll, read_table
from lotline.sources.versions import Version, VersionedFolder


class CacheMismatchError(ValueError):
    """Raised when the cached data does not match the request."""


def extract_snapshot(spark: SparkSession, cache_dir: str) -> KeyedTable:
    """Return the extract table in `cache_dir`. A parcel's rows are always replaced together."""
    return KeyedTable(spark, f"{cache_dir}/roll", EXTRACT_SCHEMA, PARCEL_KEY)


def get_or_create_extract(roll: Roll, snapshot: KeyedTable) -> DataFrame:
    """Return the extract stored in `snapshot`, building it from the roll only on a cache miss.

    Raises `CacheMismatchError` if the roll is pinned to a different year than the stored extract.
    """
    version = snapshot.folder.latest()
    if version is None:
        snapshot.replace(extract_rows(roll), roll_year=roll.current_year)
    elif roll.pinned_year is not None:
        _require_year(version, roll.pinned_year)
    return snapshot.read()


def refresh_extract(roll: Roll, snapshot: KeyedTable, since: datetime) -> DataFrame:
    """Upsert the parcels edited at or after the local time `since`, and return their keys.

    Only their rows are joined and written. The previous version stays current until the write
    completes. A new roll year changes every parcel without an edit, so it needs a new cache.
    """
    _require_year(snapshot.folder.current(), roll.current_year)
    is_recent = F.col("last_modified") >= F.lit(since.isoformat()).cast(LOCAL_TIME)
    edited_keys, count = spool(
        roll.table("track_mgr").filter(is_recent).select(*PARCEL_KEY).distinct()
    )
    if count:
        snapshot.upsert(
            extract_rows(roll.restricted_to(edited_keys)), roll_year=roll.current_year
        )
    return edited_keys


def _require_year(version: Version, year: int | None) -> None:
    cached_year = version.notes["roll_year"]
    if cached_year != year:
        raise CacheMismatchError(f"the cached extract is of {cached_year}, not {year}")


class YearPartitionedTable:
    """A table partitioned by roll year, so that each year can be reloaded independently."""

    def __init__(self, spark: SparkSession, root: str, schema: StructType):
        self.spark = spark
        self.folder = VersionedFolder(spark, root)
        self.schema = schema

    def paths(self) -> dict[int, str]:
        """Return the current partition path for each stored year."""
        latest = self.folder.latest()
        return {
            _parse_partition_year(path): path
            for path in (latest.paths if latest else [])
        }

    def load(self, df: DataFrame) -> list[int]:
        """Atomically overwrite the partitions for the years in `df`, and return those years.

        Other partitions are neither read nor written.
        """
        previous = self.folder.latest()
        existing_paths = self.paths()
        staging_dir = self.folder.draft()
        df.withColumn("year", F.col("roll_yr")).write.partitionBy("year").parquet(
            staging_dir
        )
        new_paths = {
            _parse_partition_year(name): f"{staging_dir}/{name}"
            for name in files.list_names(self.spark, staging_dir)
        }
        self.folder.publish(list((existing_paths | new_paths).values()), previous)
        return sorted(new_paths)

    def read(self, years: Collection[int] | None = None) -> DataFrame:
        """Read the partitions for `years`, or all partitions by default."""
        paths = [
            path
            for year, path in self.paths().items()
            if years is None or year in years
        ]
        return self.spark.read.schema(self.schema).parquet(*paths)


def _parse_partition_year(path: str) -> int:
    return int(path.rpartition("year=")[2])


def roll_street_lookup(
    spark: SparkSession,
    data_dir: str,
    street: str = "Velmora",
    cache_dir: str | None = None,
) -> DataFrame:
    """Return the cached extract rows whose street name exactly matches `street`."""
    snapshot = extract_snapshot(spark, cache_dir or new_scratch_path(spark, "cache"))
    extract = get_or_create_extract(read_roll(spark, data_dir), snapshot)
    return extract.filter(F.col("loc_st_name") == street)


def csv_cache_round_trip(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    table: str = "roll_owner",
) -> DataFrame:
    """Write a roll table to CSV for tools that need text input, and read it back."""
    df = read_table(spark, data_dir, table)
    path = publish_delimited(
        df, f"{output_dir or new_scratch_path(spark, 'csv')}/{table}"
    )
    return read_delimited(spark, path, df.schema)
