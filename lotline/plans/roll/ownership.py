"""Current and historical parcel ownership.

`roll_owner` lists everyone who ever had a share in a parcel; `parcel_to_owner` links them to it
per roll year, with ranking 1 for that year's owners and 2 for its sellers.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotline.operators.dedup import keep_first
from lotline.schemas import BY_OWNER, BY_PARCEL, OWNER_KEY, PARCEL_KEY
from lotline.sources.tables import Roll, read_roll

# The roll's codes for owner types.
PRIMARY = "P"
ADDITIONAL = "A"

# Maps an additional owner's source columns to their names in the extract.
ADDITIONAL_OWNER_NAMES = {
    "owner_id": "pa_owner_id",
    "owner_first_name": "pa_owner_first_name",
    "owner_initial_name": "pa_owner_init_name",
    "owner_last_name": "pa_owner_last_name",
    "owner_name_suffix": "pa_owner_name_suffix",
}


def get_owners_by_type(roll: Roll, owner_type: str | list[str]) -> DataFrame:
    """Return past and present owners of the given type or types."""
    return roll.table("roll_owner").filter(F.col("owner_type").isin(owner_type))


def get_ownership_links(roll: Roll) -> DataFrame:
    """Return ownership links (ranking 1) with `roll_yr`, and `sale_date` cast to a date."""
    links = roll.table("parcel_to_owner").filter(F.col("ranking_by_roll_yr") == 1)
    return links.select(
        *OWNER_KEY, "roll_yr", F.to_date("sale_date").alias("sale_date")
    )


def get_owners_in_year(
    roll: Roll, owner_type: str | list[str], year: int | None
) -> DataFrame:
    """Return a year's owners of the given type or types, one row per distinct sale date."""
    sales = (
        get_ownership_links(roll)
        .filter(F.col("roll_yr") == year)
        .drop("roll_yr")
        .distinct()
    )
    owners = get_owners_by_type(roll, owner_type)
    return owners.join(sales.hint("merge"), BY_OWNER).select(
        *owners.columns, "sale_date"
    )


def get_lead_owners(roll: Roll, owner_type: str, year: int | None) -> DataFrame:
    """Return each parcel's lowest-ID owner of a type in `year`, with their latest sale date."""
    links = get_ownership_links(roll).filter(F.col("roll_yr") == year)
    sales = links.groupBy(*OWNER_KEY).agg(F.max("sale_date").alias("sale_date"))
    owners = get_owners_by_type(roll, owner_type).join(sales, OWNER_KEY)
    return keep_first(owners, PARCEL_KEY, ["owner_id"])


def get_current_owners(roll: Roll) -> DataFrame:
    """Return each parcel's current lead primary owner, as used in imports and reports."""
    return get_lead_owners(roll, PRIMARY, roll.current_year)


def join_parcels_to_current_owner(roll: Roll, how: str = "inner") -> DataFrame:
    """Join parcels to their current owner; `how="left"` keeps parcels without one."""
    # The parcel table's own owner_id is stale: it refers to an early owner and is not maintained.
    return (
        roll.table("parcel")
        .drop("owner_id")
        .join(get_current_owners(roll), PARCEL_KEY, how)
    )


def get_first_additional_owners(owners: DataFrame) -> DataFrame:
    """Return each parcel's lowest-ID additional owner, using the extract's column names.

    `owners` is the output of `get_owners_in_year`.
    """
    additional = owners.filter(F.col("owner_type") == ADDITIONAL).select(
        *PARCEL_KEY, *ADDITIONAL_OWNER_NAMES
    )
    return keep_first(additional, BY_PARCEL, ["owner_id"]).withColumnsRenamed(
        ADDITIONAL_OWNER_NAMES
    )


def primary_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all current primary owners of every parcel, one row per sale date."""
    roll = read_roll(spark, data_dir)
    return get_owners_in_year(roll, PRIMARY, roll.current_year).select(
        *PARCEL_KEY,
        F.col("owner_id").alias("powner_id"),
        "sale_date",
        "owner_first_name",
        "owner_initial_name",
        "owner_last_name",
    )


def additional_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the name of each parcel's first current additional owner."""
    roll = read_roll(spark, data_dir)
    return get_first_additional_owners(
        get_owners_in_year(roll, ADDITIONAL, roll.current_year)
    )


def ownership_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parcels that gained, lost or changed their owner since the final roll."""
    roll = read_roll(spark, data_dir)
    owner = F.struct("owner_id", "owner_last_name", "sale_date")
    parcels = roll.table("parcel").select(*PARCEL_KEY)
    for name, year in {"old": roll.final_year, "new": roll.current_year}.items():
        owners = get_lead_owners(roll, PRIMARY, year).select(
            *PARCEL_KEY, owner.alias(name)
        )
        parcels = parcels.join(owners, PARCEL_KEY, "left")

    old, new = F.col("old"), F.col("new")
    change_kind = (
        F.when(old.isNull(), "gained").when(new.isNull(), "lost").otherwise("changed")
    )
    return parcels.filter(~old["owner_id"].eqNullSafe(new["owner_id"])).select(
        *PARCEL_KEY,
        change_kind.alias("change_kind"),
        old["owner_id"].alias("old_owner_id"),
        new["owner_id"].alias("new_owner_id"),
        old["owner_last_name"].alias("old_last_name"),
        new["owner_last_name"].alias("new_last_name"),
        new["sale_date"].alias("sale_date"),
    )


def ownership_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each primary owner's contiguous ownership periods, for point-in-time lookups."""
    roll = read_roll(spark, data_dir)
    ownership_years = (
        get_ownership_links(roll)
        .filter(F.col("roll_yr") <= roll.current_year)
        .groupBy(*OWNER_KEY, "roll_yr")
        .agg(F.min("sale_date").alias("sale_date"))
    )
    # Gaps and islands: after deduplication, each window partition has one row per year, so the
    # year minus the row number is constant across consecutive years and identifies the period.
    owner_window = Window.partitionBy(*OWNER_KEY).orderBy("roll_yr")
    return (
        ownership_years.withColumn(
            "run", F.col("roll_yr") - F.row_number().over(owner_window)
        )
        .groupBy(*OWNER_KEY, "run")
        .agg(
            F.min("roll_yr").alias("from_yr"),
            F.max("roll_yr").alias("to_yr"),
            (F.max("roll_yr") == roll.current_year).alias("is_current"),
            F.min("sale_date").alias("sale_date"),
        )
        .drop("run")
        .join(get_owners_by_type(roll, PRIMARY).select(*OWNER_KEY), OWNER_KEY)
    )
