"""Join address points to parcels on the print key (the printed tax-map key).

Points have no district, and print keys are not unique across districts. Parcels are therefore
deduplicated to the first one per key, which makes the join many-to-one and deterministic.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotline.functions.dates import format_compact_date
from lotline.functions.labels import format_point_street
from lotline.functions.text import coalesce_to_space
from lotline.operators.dedup import keep_first
from lotline.operators.joins import splittable_join, anti_join
from lotline.plans.roll.ownership import get_current_owners
from lotline.schemas import PARCEL_KEY
from lotline.sources.tables import read_points, read_roll, read_table


def print_keys(df: DataFrame) -> DataFrame:
    """Return the distinct print keys of parcels or points."""
    return df.select("print_key").distinct()


def deduplicate_parcels_by_print_key(parcels: DataFrame) -> DataFrame:
    """Keep the first parcel for each print key, treating null keys as a single group."""
    return keep_first(parcels, ["print_key"], PARCEL_KEY)


def link_points(
    points: DataFrame, parcels: DataFrame, match_null_keys: bool = False
) -> DataFrame:
    """Deduplicate parcels by print key, then inner join points to them on an exact key match."""
    return link_to_deduplicated_parcels(
        points, deduplicate_parcels_by_print_key(parcels), match_null_keys
    )


def link_to_deduplicated_parcels(
    points: DataFrame, deduplicated_parcels: DataFrame, match_null_keys: bool = False
) -> DataFrame:
    """Join points to the output of `deduplicate_parcels_by_print_key`, as in `link_points`."""
    if not match_null_keys:
        return splittable_join(points, deduplicated_parcels, ["print_key"])
    # Wrap the key in a struct so that nulls compare equal.
    null_safe_key = F.struct("print_key")
    keyed_parcels = deduplicated_parcels.withColumn("_key", null_safe_key).drop(
        "print_key"
    )
    return splittable_join(
        points.withColumn("_key", null_safe_key), keyed_parcels, ["_key"]
    ).drop("_key")


def find_unlinked_points(points: DataFrame, parcels: DataFrame) -> DataFrame:
    """Return points whose print key is null or matches no parcel."""
    return anti_join(points, print_keys(parcels), ["print_key"])


def link_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every county address point that matches on print key, along with its parcel."""
    linked_points = link_points(
        read_points(spark, data_dir), read_table(spark, data_dir, "parcel")
    )
    return linked_points.select(
        "feed_seq",
        "id",
        "print_key",
        *PARCEL_KEY,
        format_point_street().alias("property_street"),
        F.col("zipcode").alias("property_zip"),
    )


def roll_by_print_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per print key with its parcel, owner, class and last modified date."""
    roll = read_roll(spark, data_dir)
    last_modified = F.max("last_modified").alias("last_modified")
    return (
        deduplicate_parcels_by_print_key(roll.table("parcel").drop("owner_id"))
        .join(get_current_owners(roll), PARCEL_KEY, "left")
        .join(roll.in_year("assessment", roll.final_year), PARCEL_KEY, "left")
        .join(
            roll.table("track_mgr").groupBy(*PARCEL_KEY).agg(last_modified),
            PARCEL_KEY,
            "left",
        )
        .select(
            "print_key",
            *PARCEL_KEY,
            coalesce_to_space("account_nbr").alias("account_number"),
            "prop_class",
            F.col("owner_id").alias("powner_id"),
            "owner_last_name",
            format_compact_date("sale_date").alias("sale_date"),
            format_compact_date("last_modified").alias("fmdate"),
        )
    )
