"""Match proposals for records the print key join misses. Proposals do not modify the import.

Parcels are aggregated to one row per match key before any join, and points are matched on their
distinct values, so duplicates on both sides cannot cause join fan-out.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotline.functions.grid import COUNTY_GRID, Grid, parcel_position
from lotline.functions.keys import normalise_print_key
from lotline.functions.labels import format_parcel_street
from lotline.functions.text import blank_to_null, normalise_text
from lotline.operators.edit_distance import within_edits
from lotline.operators.joins import splittable_join, anti_join
from lotline.operators.nearby import nearby_sites
from lotline.operators.tables import union_all
from lotline.plans.linking.link import print_keys, find_unlinked_points
from lotline.schemas import PARCEL_KEY
from lotline.scratch import checkpoint
from lotline.sources.tables import read_points, read_table

MAX_STREET_EDITS = 2
MAX_DISTANCE_FEET = 100.0

POINT_KEY = ["feed_seq", "id"]


def match_by_clean_key(points: DataFrame, parcels: DataFrame) -> DataFrame:
    """Match each point to the first parcel with the same normalised print key."""
    join_key = {"clean_key": normalise_print_key("print_key")}
    matches = splittable_join(
        points.withColumns(join_key),
        _group_candidate_parcels(parcels, join_key),
        list(join_key),
    )
    return matches.select(*POINT_KEY, "clean_key", "first.*", "candidates")


def match_by_street(
    points: DataFrame, parcels: DataFrame, max_edits: int = MAX_STREET_EDITS
) -> DataFrame:
    """Match each point to a parcel by lowest street edit distance, blocking on ZIP and number."""
    blocking_keys = ["zip", "number"]
    point_match_keys = {
        "zip": normalise_text("zipcode"),
        "number": normalise_text("st_number"),
        "spelt": normalise_text("st_name"),
    }
    parcel_match_keys = {
        "zip": normalise_text("loc_zip"),
        "number": normalise_text("loc_st_nbr"),
        "street": normalise_text("loc_st_name"),
    }
    points = checkpoint(
        points.withColumns(point_match_keys)
        .select(*POINT_KEY, *point_match_keys)
        .dropna()
    )
    candidates = checkpoint(_group_candidate_parcels(parcels, parcel_match_keys))

    fuzzy_matches = within_edits(
        points, candidates, blocking_keys, "spelt", "street", max_edits
    )
    best_matches = (
        splittable_join(fuzzy_matches, candidates, list(parcel_match_keys))
        .groupBy(*point_match_keys)
        .agg(
            F.min(F.struct("edits", "first")).alias("best"),
            F.sum("candidates").alias("total"),
        )
    )
    return splittable_join(points, best_matches, list(point_match_keys)).select(
        *POINT_KEY, "best.first.*", "best.edits", F.col("total").alias("candidates")
    )


def match_by_position(
    points: DataFrame,
    parcels: DataFrame,
    max_feet: float = MAX_DISTANCE_FEET,
    grid: Grid = COUNTY_GRID,
) -> DataFrame:
    """Match each point to the nearest parcel within `max_feet`."""
    projected_points = points.withColumns(grid.point_position()).select(
        *POINT_KEY, "east", "north"
    )
    return (
        nearby_sites(
            projected_points,
            _group_candidate_parcels(parcels, parcel_position()),
            max_feet,
        )
        .groupBy(*POINT_KEY)
        .agg(F.min(F.struct("distance", "first")).alias("best"))
        .select(*POINT_KEY, "best.first.*", F.col("best.distance").alias("distance_ft"))
    )


def _group_candidate_parcels(
    parcels: DataFrame, match_keys: Mapping[str, Column]
) -> DataFrame:
    """Group by non-null `match_keys`, returning the `first` parcel and the `candidates` count."""
    return (
        parcels.withColumns(dict(match_keys))
        .dropna(subset=list(match_keys))
        .groupBy(*match_keys)
        .agg(
            F.min(F.struct(*PARCEL_KEY)).alias("first"),
            F.count("*").alias("candidates"),
        )
    )


def _read_unlinked_points_and_parcels(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    parcels = read_table(spark, data_dir, "parcel")
    return find_unlinked_points(read_points(spark, data_dir), parcels), parcels


def relink_by_clean_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover links where the print keys differ only in whitespace, case or leading zeros."""
    return match_by_clean_key(*_read_unlinked_points_and_parcels(spark, data_dir))


def relink_by_similar_street(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose parcels for unlinked points by ZIP, house number and a fuzzy street name match."""
    return match_by_street(*_read_unlinked_points_and_parcels(spark, data_dir))


def relink_by_nearest_parcel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose the nearest parcel within 100 feet for each unlinked point."""
    return match_by_position(*_read_unlinked_points_and_parcels(spark, data_dir))


def relink_proposals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the three matchers into one proposal per unlinked point, with vote counts.

    The parcel with the most votes is selected. Ties are broken by matcher priority: normalised
    key, then street, then position.
    """
    points, parcels = _read_unlinked_points_and_parcels(spark, data_dir)
    points = checkpoint(points)
    votes = union_all(
        matcher(points, parcels).select(
            *POINT_KEY, *PARCEL_KEY, F.lit(rank).alias("rank")
        )
        for rank, matcher in enumerate(
            [match_by_clean_key, match_by_street, match_by_position]
        )
    )
    vote_counts = votes.groupBy(*POINT_KEY, *PARCEL_KEY).agg(
        F.count("*").alias("agreeing"), (-F.min("rank")).alias("trust")
    )
    best_match = F.max(F.struct("agreeing", "trust", *PARCEL_KEY))
    return vote_counts.groupBy(*POINT_KEY).agg(
        *(best_match[name].alias(name) for name in (*PARCEL_KEY, "agreeing")),
        (F.sum("agreeing") - best_match["agreeing"]).alias("dissenting"),
    )


def unmatched_parcel_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a fallback address from the roll's location fields for each parcel without a point."""
    parcels = read_table(spark, data_dir, "parcel")
    return anti_join(
        parcels, print_keys(read_points(spark, data_dir)), ["print_key"]
    ).select(
        *PARCEL_KEY,
        "print_key",
        format_parcel_street().alias("property_street"),
        blank_to_null("loc_muni_name").alias("property_city"),
        blank_to_null("loc_zip").alias("property_zip"),
    )
