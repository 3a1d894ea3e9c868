"""Latest deed references (book and page) per parcel, from the roll's two deed ledgers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotline.operators.dedup import keep_latest
from lotline.operators.joins import splittable_join
from lotline.operators.tables import union_all
from lotline.schemas import PARCEL_KEY
from lotline.sources.tables import Roll, read_roll

DEED_KEY = [*PARCEL_KEY, "book", "page"]


def union_ledgers(roll: Roll) -> DataFrame:
    """Union both ledgers, adding a `ledger` column with each entry's source table."""
    return union_all(
        roll.table(name)
        .withColumnsRenamed({"pcl_book": "book", "pcl_page": "page"})
        .withColumn("ledger", F.lit(name))
        for name in ("historical", "deed_ref")
    )


def get_latest_entries(entries: DataFrame) -> DataFrame:
    """Return the entries with the highest `counter` per ledger and parcel, including ties."""
    return keep_latest(entries, ["ledger", *PARCEL_KEY], "counter")


def filter_entries_with_book(entries: DataFrame) -> DataFrame:
    """Drop entries with a missing `book`, which the ledgers store as null or spaces."""
    return entries.filter(F.rtrim("book") != "")


def get_current_deeds(roll: Roll) -> DataFrame:
    """Return the latest deeds from both ledgers, deduplicated.

    If the latest entry has no book, the parcel has no deed in that ledger: falling back to an
    older entry would point to a former owner.
    """
    return (
        filter_entries_with_book(get_latest_entries(union_ledgers(roll)))
        .select(*DEED_KEY)
        .distinct()
    )


def latest_deeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each parcel's latest deed book and page; ledger conflicts or ties yield extra rows."""
    return get_current_deeds(read_roll(spark, data_dir))


def deed_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest deeds of parcels that appear in both ledgers with conflicting entries."""
    entries = filter_entries_with_book(
        get_latest_entries(union_ledgers(read_roll(spark, data_dir)))
    )
    deeds = entries.groupBy(*DEED_KEY).agg(
        F.bool_or(F.col("ledger") == "historical").alias("historical"),
        F.bool_or(F.col("ledger") == "deed_ref").alias("deed_ref"),
    )
    in_both = F.col("historical") & F.col("deed_ref")
    has_conflict = (
        F.bool_or("historical") & F.bool_or("deed_ref") & ~F.bool_and(in_both)
    )
    conflicts = (
        deeds.groupBy(*PARCEL_KEY)
        .agg(has_conflict.alias("disputed"))
        .filter("disputed")
    )
    found_in = (
        F.when(in_both, "both")
        .when(F.col("historical"), "historical")
        .otherwise("deed_ref")
    )
    return splittable_join(deeds, conflicts, PARCEL_KEY).select(
        *DEED_KEY, found_in.alias("found_in")
    )
