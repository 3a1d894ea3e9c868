"""Refresh an old parcel export from a newer parcel list.

The old export stores `parcel_id` as a string. The new list has each parcel's id before and after a
renumbering, in `parcel_id_old` and `parcel_id_new`. Both store their line order in `row_seq`; all
other columns are discovered from their schemas.
"""

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lotline.operators.dedup import keep_first
from lotline.operators.graph import resolve_chain_ends
from lotline.operators.joins import get_shared_columns, join_with_suffixes
from lotline.scratch import checkpoint, new_scratch_path
from lotline.sources.delimited import TAB, publish_delimited
from lotline.sources.tables import read_archived_export

log = logging.getLogger(__name__)

KEY = ["parcel_id"]

# Suffixes for the old and new values of a column present in both inputs.
SUFFIXES = ("_old1", "_new1")

# Source-file metadata rather than parcel attributes. An unnamed first column is read as _c0.
METADATA_COLUMNS = ("row_seq", "file_index", "_c0")


def add_legacy_join_key(new_df: DataFrame) -> DataFrame:
    """Add the old export's join key to the new list by casting `parcel_id_old` to a string."""
    return new_df.withColumn("parcel_id", F.col("parcel_id_old").cast("string"))


def filter_with_new_parcel_id(new_df: DataFrame) -> DataFrame:
    """Keep the rows of the new list that have a parcel id after the renumbering."""
    return new_df.filter(F.col("parcel_id_new").isNotNull())


def refresh_export(
    old_df: DataFrame, new_df: DataFrame, matched_only: bool = False
) -> DataFrame:
    """Return one row per parcel in `old_df`, with all shared columns taken from `new_df`.

    Values are overwritten, not coalesced: a null or missing row in `new_df` discards the old value.
    Parcels found only in `new_df` are excluded; `matched_only` also excludes those without a new
    id. Each side is deduplicated to its first row per parcel before the join, so duplicate keys
    cannot cause fan-out.
    """
    new_df = add_legacy_join_key(
        filter_with_new_parcel_id(new_df) if matched_only else new_df
    )
    old_df, new_df = (
        keep_first(df, KEY, ["row_seq"]).drop(*METADATA_COLUMNS)
        for df in (old_df, new_df)
    )
    base_df = old_df.drop(*get_shared_columns(old_df, new_df, KEY))
    return base_df.join(new_df, KEY, "inner" if matched_only else "left")


def publish_refresh(refreshed_df: DataFrame, output_dir: str) -> str:
    """Publish a refreshed export as TSV files, log its shape and return the output path."""
    observation = Observation()
    observed_df = refreshed_df.observe(observation, F.count("*").alias("rows"))
    path = publish_delimited(observed_df, f"{output_dir}/refreshed_export", TAB)
    log.info(
        "%s has %d rows and %d columns",
        path,
        observation.get["rows"],
        len(refreshed_df.columns),
    )
    return path


def read_old_and_new_exports(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the archived old export and new parcel list from the input tables."""
    return tuple(read_archived_export(spark, data_dir, name) for name in ("old", "new"))


def snapshot_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the old export's parcels, updated with values from the new list."""
    refreshed_df = checkpoint(
        refresh_export(*read_old_and_new_exports(spark, data_dir))
    )
    publish_refresh(refreshed_df, output_dir or new_scratch_path(spark, "refresh"))
    return refreshed_df


def snapshot_side_by_side(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare old and new values for each matching pair of rows, for review before a refresh."""
    old_df, new_df = read_old_and_new_exports(spark, data_dir)
    shared_cols = get_shared_columns(old_df, new_df, [*KEY, *METADATA_COLUMNS])
    old_values, new_values = (
        F.array(*(name + suffix for name in shared_cols)) for suffix in SUFFIXES
    )
    return join_with_suffixes(
        old_df,
        add_legacy_join_key(filter_with_new_parcel_id(new_df)),
        KEY,
        SUFFIXES,
        "inner",
    ).select(
        *(f"row_seq{suffix}" for suffix in SUFFIXES),
        "parcel_id",
        "parcel_id_new",
        *(name + suffix for name in shared_cols for suffix in SUFFIXES),
        (old_values != new_values).alias("differs"),
    )


def parcel_renumber_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each old parcel id to its current id by following its chain of renumberings."""
    renumberings = read_archived_export(spark, data_dir, "new").dropna(
        subset=["parcel_id_old", "parcel_id_new"]
    )
    successors = keep_first(renumberings, ["parcel_id_old"], ["row_seq"]).select(
        F.col("parcel_id_old").alias("node"), F.col("parcel_id_new").alias("successor")
    )
    return resolve_chain_ends(successors).select(
        F.col("node").alias("parcel_id_old"),
        F.col("end").alias("final_parcel_id"),
        F.col("hops").cast("int"),
        F.col("end").isNull().alias("circular"),
    )
