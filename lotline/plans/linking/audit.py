"""Audits of the print key join: dropped records, key collisions and address mismatches."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotline.functions.labels import format_point_street
from lotline.functions.text import normalise_text
from lotline.operators.joins import splittable_join, semi_join
from lotline.operators.tables import merge_group, union_all
from lotline.plans.linking.link import (
    link_points,
    deduplicate_parcels_by_print_key,
    print_keys,
)
from lotline.schemas import PARCEL_KEY
from lotline.scratch import checkpoint
from lotline.settings import MAIN_CITY
from lotline.sources.features import filter_by_municipality
from lotline.sources.tables import read_points, read_table

# Theta sketches hold 2^16 keys: counts are exact below that, with a 0.4% standard error above.
OVERLAP_SKETCH_BITS = 16


def point_dispositions(
    spark: SparkSession, data_dir: str, municipality: str = MAIN_CITY.municipality
) -> DataFrame:
    """Label each address point as exported or with the reason it is dropped from the import."""
    known_print_keys = print_keys(read_table(spark, data_dir, "parcel")).withColumn(
        "known", F.lit(True)
    )
    drop_reason = (
        F.when(~F.col("mcdname").eqNullSafe(municipality), "other_municipality")
        .when(F.col("print_key").isNull(), "no_print_key")
        .when(F.col("known").isNull(), "no_parcel")
    )
    points = checkpoint(
        splittable_join(
            read_points(spark, data_dir), known_print_keys, ["print_key"], "left"
        ).select(
            "feed_seq",
            "id",
            drop_reason.alias("disposition"),
            format_point_street().alias("street"),
        )
    )
    linked_points = points.filter(F.col("disposition").isNull())
    first_per_street = linked_points.groupBy("street").agg(
        F.min("feed_seq").alias("kept_feed_seq")
    )
    is_first = F.col("feed_seq") == F.col("kept_feed_seq")
    classified_points = splittable_join(
        linked_points, first_per_street, ["street"]
    ).withColumn(
        "disposition", F.when(is_first, "exported").otherwise("repeated_street")
    )
    return union_all(
        [points.filter(F.col("disposition").isNotNull()), classified_points]
    ).drop("street")


def link_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count linked parcels per district, with unlinked parcels broken down by reason."""
    parcels = read_table(spark, data_dir, "parcel")
    parcel_counts = parcels.groupBy("swis").agg(
        F.count("*").alias("parcels"), F.count("print_key").alias("keyed")
    )
    points_per_key = read_points(spark, data_dir).groupBy("print_key").count()
    link_counts = (
        deduplicate_parcels_by_print_key(parcels.filter(F.col("print_key").isNotNull()))
        .join(points_per_key, "print_key", "left")
        .groupBy("swis")
        .agg(
            F.count("*").alias("keys"),
            F.count("count").alias("linked"),
            F.sum("count").alias("points"),
        )
    )
    return (
        parcel_counts.join(link_counts, "swis", "left")
        .fillna(0)
        .select(
            "swis",
            "parcels",
            (F.col("parcels") - F.col("keyed")).alias("no_key"),
            (F.col("keyed") - F.col("keys")).alias("shadowed"),
            "linked",
            (F.col("keys") - F.col("linked")).alias("no_point"),
            "points",
            (F.col("linked") / F.col("parcels")).alias("linked_share"),
        )
    )


def print_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return parcels with a duplicate print key, along with the parcel the import links to."""
    parcels = read_table(spark, data_dir, "parcel")
    duplicate_keys = (
        parcels.groupBy("print_key", "swis")
        .agg(F.count("*").alias("parcels"), F.min("parcel_id").alias("parcel_id"))
        .groupBy("print_key")
        .agg(
            F.sum("parcels").alias("parcels"),
            F.count("*").alias("districts"),
            F.min("swis").alias("kept_swis"),
            F.min_by("parcel_id", "swis").alias("kept_parcel_id"),
        )
        .filter(F.col("parcels") > 1)
    )
    return splittable_join(parcels, duplicate_keys, ["print_key"]).select(
        *PARCEL_KEY, *duplicate_keys.columns
    )


def street_collisions(
    spark: SparkSession, data_dir: str, municipality: str = MAIN_CITY.municipality
) -> DataFrame:
    """Find street addresses where deduplication collapses several parcels or ZIPs into one row."""
    points = filter_by_municipality(read_points(spark, data_dir), municipality)
    linked_points = semi_join(
        points, print_keys(read_table(spark, data_dir, "parcel")), ["print_key"]
    )
    return (
        linked_points.groupBy(format_point_street().alias("property_street"))
        .agg(
            F.count("*").alias("points"),
            F.count_distinct("print_key").alias("print_keys"),
            F.count_distinct("zipcode").alias("zips"),
            F.min("feed_seq").alias("kept_feed_seq"),
            F.min_by("print_key", "feed_seq").alias("kept_print_key"),
        )
        .filter((F.col("print_keys") > 1) | (F.col("zips") > 1))
    )


def address_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find house number, ZIP and street mismatches between linked points and their parcels."""

    def build_comparison(
        field_name: str, point_columns: list[str], roll_columns: list[str]
    ) -> Column:
        return F.struct(
            F.lit(field_name).alias("field_name"),
            normalise_text(F.concat_ws(" ", *point_columns)).alias("point_value"),
            normalise_text(F.concat_ws(" ", *roll_columns)).alias("roll_value"),
        )

    comparisons = F.array(
        build_comparison("number", ["st_number"], ["loc_st_nbr"]),
        build_comparison("zip", ["zipcode"], ["loc_zip"]),
        build_comparison(
            "street", ["st_name", "st_suffix"], ["loc_st_name", "loc_mail_st_suff"]
        ),
    )
    return (
        link_points(read_points(spark, data_dir), read_table(spark, data_dir, "parcel"))
        .select("feed_seq", *PARCEL_KEY, F.inline(comparisons))
        .filter(F.col("point_value") != F.col("roll_value"))
        .select("feed_seq", "field_name", *PARCEL_KEY, "point_value", "roll_value")
    )


def approx_print_key_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many print keys the two sources share, in one scan and without a join."""
    sources = {
        "roll": read_table(spark, data_dir, "parcel"),
        "feed": read_points(spark, data_dir),
    }
    # Hash the keys first because theta sketches ignore empty strings.
    key_hashes = union_all(
        df.filter(F.col("print_key").isNotNull()).select(
            F.xxhash64("print_key").alias(name)
        )
        for name, df in sources.items()
    )
    partial_sketches = key_hashes.groupBy(merge_group()).agg(
        *(F.theta_sketch_agg(name, OVERLAP_SKETCH_BITS).alias(name) for name in sources)
    )
    roll_sketch, feed_sketch = (
        F.theta_union_agg(name, OVERLAP_SKETCH_BITS) for name in sources
    )
    sketches = {
        "roll_keys": roll_sketch,
        "feed_keys": feed_sketch,
        "either_keys": F.theta_union(roll_sketch, feed_sketch, OVERLAP_SKETCH_BITS),
        "shared_keys": F.theta_intersection(roll_sketch, feed_sketch),
    }
    return partial_sketches.agg(
        *(
            F.theta_sketch_estimate(sketch).alias(name)
            for name, sketch in sketches.items()
        )
    )
