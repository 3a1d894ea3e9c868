"""Assessed values: control totals, year-over-year changes and distribution."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotline.schemas import PARCEL_KEY, TABLES
from lotline.sources.saved_queries import QueryFolder
from lotline.sources.tables import read_table

QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}

# A quantile's relative rank error within its group is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000


def named_query_run(
    spark: SparkSession,
    data_dir: str,
    name: str = "roll_years",
    query_dir: str | None = None,
    parameters: Mapping[str, str] | None = None,
) -> DataFrame:
    """Run a saved SQL file over the input tables. The default query totals the active parcels."""
    folder = QueryFolder(query_dir)
    sql = folder.text(name).lower()
    tables = {
        table: read_table(spark, data_dir, table) for table in TABLES if table in sql
    }
    return folder.run(spark, name, tables, {"active": "A", **(parameters or {})})


def saved_script_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parcels added or dropped this year, using a saved SQL script with variables."""
    return named_query_run(spark, data_dir, "roll_turnover")


def roll_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute control totals by year, district and class, with district and year subtotals."""
    dimensions = ["roll_yr", "swis", "prop_class"]
    measures = {
        "parcels": F.count("*"),
        "valued_parcels": F.count("total_av"),
        "land_av": F.sum("land_av"),
        "total_av": F.sum("total_av"),
    }
    # Pre-aggregate by class so that the three grouping sets do not triple the assessment rows.
    class_totals = (
        read_table(spark, data_dir, "assessment")
        .groupBy(*dimensions)
        .agg(*(measure.alias(name) for name, measure in measures.items()))
    )
    grain = (
        F.when(F.grouping("swis") == 1, "year")
        .when(F.grouping("prop_class") == 1, "district")
        .otherwise("class")
    )
    return (
        class_totals.groupingSets(
            [dimensions, dimensions[:2], dimensions[:1]], *dimensions
        )
        .agg(grain.alias("grain"), *(F.sum(name).alias(name) for name in measures))
        .select("grain", *dimensions, *measures)
    )


def assessment_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return changes in total value or property class between consecutive roll years."""
    # A parcel is assessed once a year, so window partitions are bounded by the number of years.
    parcel_window = Window.partitionBy(*PARCEL_KEY).orderBy("roll_yr")
    lagged = read_table(spark, data_dir, "assessment").select(
        *PARCEL_KEY,
        "roll_yr",
        *(
            F.lag(name).over(parcel_window).alias(f"old_{name}")
            for name in ("roll_yr", "total_av")
        ),
        F.lag("prop_class").over(parcel_window).alias("old_prop_class"),
        F.col("total_av").alias("new_total_av"),
        F.col("prop_class").alias("new_prop_class"),
    )
    old = F.col("old_total_av")
    new = F.col("new_total_av")
    is_unchanged = old.eqNullSafe(new) & F.col("old_prop_class").eqNullSafe(
        F.col("new_prop_class")
    )
    return lagged.filter(
        (F.col("old_roll_yr") + 1 == F.col("roll_yr")) & ~is_unchanged
    ).select(
        *PARCEL_KEY,
        "roll_yr",
        old,
        new,
        (new - old).alias("av_change"),
        F.try_divide(new, old).alias("av_ratio"),
        "old_prop_class",
        "new_prop_class",
    )


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the positive assessed values per roll year and property class."""
    estimates = F.percentile_approx(
        "total_av", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        read_table(spark, data_dir, "assessment")
        .filter(F.col("total_av") > 0)
        .groupBy("roll_yr", "prop_class")
        .agg(
            F.count("*").alias("parcels"),
            *(estimates[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )
