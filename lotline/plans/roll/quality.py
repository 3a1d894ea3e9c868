"""Data quality checks to run on a newly loaded roll before extraction."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotline.functions.text import strip
from lotline.operators.joins import semi_join, anti_join
from lotline.operators.tables import get_shape, union_all
from lotline.schemas import OWNER_KEY, PARCEL_KEY, ROLL_OWNER, ROLL_TABLES, TABLES
from lotline.scratch import checkpoint, new_scratch_path, spool
from lotline.sources.stored import publish_table
from lotline.sources.tables import Roll, read_roll, read_table

CHILD_TABLES = [name for name in ROLL_TABLES if name != "parcel"]


def table_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row and column counts of every input table."""
    return union_all(
        get_shape(read_table(spark, data_dir, name)).select(
            F.lit(name).alias("table_name"), "*"
        )
        for name in TABLES
    )


def check_integrity(roll: Roll, quarantine_dir: str) -> DataFrame:
    """Count orphan rows, duplicate rows and missing parcels for each child table.

    The full orphan rows are published to `quarantine_dir` with their `table_name` and a `reason`.
    """
    parcels = roll.table("parcel").select(*PARCEL_KEY, F.lit(True).alias("known"))
    counts_by_parcel = checkpoint(
        union_all(_count_row_copies(roll, name) for name in CHILD_TABLES)
        .groupBy("table_name", *PARCEL_KEY)
        .agg(F.sum("copies").alias("rows"), F.sum(F.col("copies") - 1).alias("repeats"))
        .join(parcels, PARCEL_KEY, "left")
    )
    # Unknown parcels are normally few. Materializing them gives Spark their size, so it can use a
    # broadcast join instead of shuffling every table again.
    unknown_parcels, _ = spool(
        counts_by_parcel.filter(F.col("known").isNull()).select(*PARCEL_KEY).distinct()
    )
    orphans = publish_table(_find_orphans(roll, unknown_parcels), quarantine_dir)

    counts = union_all(
        [
            _build_placeholder_rows(parcels.sparkSession, "table_name", CHILD_TABLES),
            counts_by_parcel.drop(*PARCEL_KEY),
            orphans.select("table_name", "reason"),
        ]
    )
    return counts.groupBy("table_name").agg(
        _sum_or_zero("rows").alias("row_count"),
        F.count("reason").alias("orphan_rows"),
        _sum_or_zero("repeats").alias("repeated_rows"),
        (parcels.count() - F.count("known")).alias("parcels_without"),
    )


def _count_row_copies(roll: Roll, table_name: str) -> DataFrame:
    table = roll.table(table_name)
    row_counts = table.groupBy(*table.columns).agg(F.count("*").alias("copies"))
    return row_counts.select(
        F.lit(table_name).alias("table_name"), *PARCEL_KEY, "copies"
    )


def _find_orphans(roll: Roll, unknown_parcels: DataFrame) -> DataFrame:
    def tag_rows(df: DataFrame, name: str, reason: str) -> DataFrame:
        return df.select(
            F.lit(name).alias("table_name"), F.lit(reason).alias("reason"), "*"
        )

    links = anti_join(roll.table("parcel_to_owner"), unknown_parcels, PARCEL_KEY)
    missing_owner = anti_join(links, roll.table("roll_owner"), OWNER_KEY)
    missing_parcel = (
        tag_rows(
            semi_join(roll.table(name), unknown_parcels, PARCEL_KEY),
            name,
            "unknown_parcel",
        )
        for name in CHILD_TABLES
    )
    return union_all(
        [*missing_parcel, tag_rows(missing_owner, "parcel_to_owner", "unknown_owner")]
    )


def roll_integrity_check(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Check the referential integrity of the roll's nine child tables and quarantine orphans."""
    output_dir = output_dir or new_scratch_path(spark, "integrity")
    return check_integrity(read_roll(spark, data_dir), f"{output_dir}/orphans")


def profile_text(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return null, blank, padded, "nan" and distinct counts and max length per string column."""
    value_counts = (
        df.unpivot([], list(columns), "column_name", "value")
        .groupBy("column_name", "value")
        .agg(F.count("*").alias("rows"))
    )
    value, stripped = F.col("value"), strip("value")

    def count_where(condition: Column) -> Column:
        return _sum_or_zero(F.when(condition, F.col("rows")))

    return (
        union_all(
            [
                value_counts,
                _build_placeholder_rows(df.sparkSession, "column_name", columns),
            ]
        )
        .groupBy("column_name")
        .agg(
            count_where(value.isNull()).alias("null_rows"),
            count_where(stripped == "").alias("blank_rows"),
            count_where((stripped != "") & (stripped != value)).alias("padded_rows"),
            count_where(stripped == "nan").alias("nan_rows"),
            F.count_distinct(F.nullif(stripped, F.lit(""))).alias("distinct_values"),
            F.max(F.length(value)).alias("max_length"),
        )
    )


def owner_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing values, padding and lengths in the owner table's string columns."""
    columns = [name for name in ROLL_OWNER.names if name not in OWNER_KEY]
    return profile_text(read_table(spark, data_dir, "roll_owner"), columns)


def _build_placeholder_rows(
    spark: SparkSession, column: str, names: Sequence[str]
) -> DataFrame:
    """Build one row per name so reports list it even on empty input, without affecting counts."""
    return spark.range(0, 1, 1, 1).select(F.explode(F.lit(list(names))).alias(column))


def _sum_or_zero(column: Column | str) -> Column:
    return F.coalesce(F.sum(column), F.lit(0))
