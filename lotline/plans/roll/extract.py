"""The roll extract: the ten roll tables denormalized into one.

A parcel gets one row for every combination of its edit dates, primary owners, latest deeds and
land, site and building records. The standard extract omits some of those columns, so it can contain
duplicate rows; the wide extract includes them, and `extract_fanout_causes` reports their counts.

Assessments come from the final year, because the current year's values are not yet binding.
Everything else comes from the current year.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lotline.functions.dates import format_compact_date
from lotline.functions.text import coalesce_to_space
from lotline.operators.fan_out import HOT_KEY_ROWS, find_hot_keys, fan_out_join
from lotline.operators.tables import union_all
from lotline.parallel import run_concurrently
from lotline.plans.roll.deeds import (
    get_current_deeds,
    filter_entries_with_book,
    union_ledgers,
)
from lotline.plans.roll.ownership import (
    ADDITIONAL,
    ADDITIONAL_OWNER_NAMES,
    PRIMARY,
    get_first_additional_owners,
    get_ownership_links,
    get_owners_in_year,
)
from lotline.schemas import (
    BY_PARCEL,
    INT,
    LONG,
    MEASURE,
    PARCEL_KEY,
    TEXT,
    struct,
    text,
)
from lotline.scratch import checkpoint, new_scratch_path
from lotline.sources.delimited import publish_delimited
from lotline.sources.tables import Roll, read_roll

# The extract's columns, in the order that downstream consumers expect.
EXTRACT_SCHEMA = struct(
    **text(
        "swis",
        "section",
        "sub_section",
        "block",
        "lot",
        "sub_lot",
        "suffix",
        "print_key",
    ),
    grid_east=LONG,
    grid_north=LONG,
    **text(
        "loc_prefix_dir",
        "loc_st_nbr",
        "loc_st_name",
        "loc_mail_st_suff",
        "loc_post_dir",
    ),
    **text("loc_unit_name", "loc_unit_nbr", "loc_muni_name", "loc_zip", "loc_zip4"),
    **text("account_number", "parcel_create_date", "active"),
    roll_yr=INT,
    **text("prop_class", "roll_section"),
    parcel_id=LONG,
    **text("fmdate", "sale_date", "own_code"),
    powner_id=LONG,
    **text("owner_type", "owner_first_name", "owner_initial_name", "owner_last_name"),
    **text("owner_name_suffix", "secondary_name"),
    **text("prefix_dir", "mail_st_nbr", "mail_st_rt", "own_mail_st_suff", "post_dir"),
    **text("mail_city", "own_mail_state", "mail_country", "mail_zip", "po_box"),
    **text(
        "own_unit_name", "own_unit_nbr", "owner_addl_addr", "desig_status", "owner_typ"
    ),
    pa_owner_id=LONG,
    **text("pa_owner_first_name", "pa_owner_init_name", "pa_owner_last_name"),
    **text("pa_owner_name_suffix", "pr_own_code"),
)

# The columns that the wide extract adds.
_VALUATION_AND_INVENTORY_SCHEMA = struct(
    **text("bank_code", "mortgage_nbr", "sch_code"),
    front=MEASURE,
    depth=MEASURE,
    acres=MEASURE,
    **text("book", "page"),
    land_av=LONG,
    total_av=LONG,
    **text("descript_1", "descript_2", "descript_3", "bldg_style", "sewer_type"),
    nbr_bedrooms=INT,
    **text("water_supply", "pr_sch_code", "pr_roll_section"),
    pr_land_av=LONG,
    pr_total_av=LONG,
    pr_prop_class=TEXT,
)
WIDE_EXTRACT_SCHEMA = StructType(
    [*EXTRACT_SCHEMA.fields, *_VALUATION_AND_INVENTORY_SCHEMA.fields]
)

# Maps each inventory table to the site number to filter on (0 is the whole parcel, 1 its main site)
# and the columns to select.
INVENTORY_TABLES = {
    "land": (0, ["front", "depth", "acres"]),
    "site": (1, ["sewer_type", "water_supply"]),
    "res_bldg": (1, ["bldg_style", "nbr_bedrooms"]),
}

# Assessment columns that are duplicated with a 'pr_' prefix and their nulls filled.
_RESTATED = [
    "own_code",
    "sch_code",
    "roll_section",
    "land_av",
    "total_av",
    "prop_class",
]


def fill_null_defaults(df: DataFrame, columns: list[str]) -> DataFrame:
    """Fill nulls in `columns` with a single space for strings and zero for numbers."""
    return df.fillna(" ", columns).fillna(0, columns)


def get_current_inventory(roll: Roll, table_name: str) -> DataFrame:
    """Return the current year's parcel attributes from `land`, `site` or `res_bldg`."""
    site_nbr, columns = INVENTORY_TABLES[table_name]
    inventory = roll.in_year(table_name, roll.current_year).filter(
        F.col("site_nbr") == site_nbr
    )
    return inventory.select(*PARCEL_KEY, *columns)


def edit_dates(roll: Roll) -> DataFrame:
    """Return the parcel key and date of every edit. The date is null for undated edits."""
    edits = roll.table("track_mgr")
    return edits.select(
        *PARCEL_KEY, F.col("last_modified").cast("date").alias("edit_date")
    )


def _collect_edit_dates(roll: Roll) -> DataFrame:
    """Collect each parcel's distinct `edit_dates` into an array, bounded at one entry per day."""
    dates = F.collect_set("edit_date")
    has_null = F.bool_or(F.col("edit_date").isNull())
    all_dates = F.when(has_null, F.concat(dates, F.array(F.lit(None)))).otherwise(dates)
    return edit_dates(roll).groupBy(*BY_PARCEL).agg(all_dates.alias("edit_dates"))


def _get_multivalued_tables(roll: Roll, owners: DataFrame) -> dict[str, DataFrame]:
    """Return the deduplicated tables that can have several rows per parcel, except edit dates."""

    def get_distinct_inventory(name: str) -> DataFrame:
        return fill_null_defaults(
            get_current_inventory(roll, name), INVENTORY_TABLES[name][1]
        ).distinct()

    return {
        "owner_rows": owners.filter(F.col("owner_type") == PRIMARY),
        "deed_rows": get_current_deeds(roll),
        "land_rows": get_distinct_inventory("land"),
        "site_rows": get_distinct_inventory("site"),
        "building_rows": get_distinct_inventory("res_bldg"),
    }


def _pack_into_struct(df: DataFrame, name: str, required: set[str]) -> DataFrame:
    """Select the parcel key and a struct of the other `required` columns, so joins copy one value."""
    columns = (
        column
        for column in df.columns
        if column in required and column not in PARCEL_KEY
    )
    return df.select(*PARCEL_KEY, F.struct(*columns).alias(name))


def enrich_parcels(
    roll: Roll, schema: StructType = EXTRACT_SCHEMA, crowded_rows: int = HOT_KEY_ROWS
) -> DataFrame:
    """Build the extract with the columns of `schema`, leaving edit dates as an unexploded array.

    Every input is deduplicated before the join. The combinations are then already distinct, so
    the wide rows never need deduplicating, and even a parcel with a third of all edits contributes
    at most one entry per day. All joins share one partitioning by parcel, except that hot keys
    (parcels reaching `crowded_rows` owner, deed or inventory rows) are spread over many tasks.
    """
    assessments = roll.in_year("assessment", roll.final_year).withColumns(
        {f"pr_{name}": F.col(name) for name in _RESTATED}
    )
    # These inputs have no limit on rows per parcel, so they can skew the joins.
    unbounded_inputs = [
        get_ownership_links(roll).filter(F.col("roll_yr") == roll.current_year),
        filter_entries_with_book(union_ledgers(roll)),
        *(get_current_inventory(roll, name) for name in INVENTORY_TABLES),
    ]
    owners, hot_keys = run_concurrently(
        assessments.sparkSession,
        lambda: checkpoint(
            get_owners_in_year(roll, [PRIMARY, ADDITIONAL], roll.current_year)
        ),
        lambda: find_hot_keys(unbounded_inputs, PARCEL_KEY, crowded_rows),
    )
    additional_owners = get_first_additional_owners(owners).withColumn(
        "owner_typ", F.lit(ADDITIONAL)
    )
    required_columns = {*schema.names, "account_nbr"}
    parcels = _pack_into_struct(roll.table("parcel"), "parcel", required_columns)
    for right in (
        _collect_edit_dates(roll),
        _pack_into_struct(assessments, "assessment", required_columns),
        _pack_into_struct(additional_owners, "additional", required_columns),
    ):
        parcels = parcels.join(right.hint("merge"), BY_PARCEL, "left")
    tables_by_width = sorted(
        _get_multivalued_tables(roll, owners).values(), key=lambda df: len(df.columns)
    )
    parcels = fan_out_join(parcels, tables_by_width, BY_PARCEL, hot_keys)
    parcels = parcels.select("*", "parcel.*", "assessment.*", "additional.*")

    non_null_columns = [
        "owner_typ",
        *ADDITIONAL_OWNER_NAMES.values(),
        *(f"pr_{name}" for name in _RESTATED if f"pr_{name}" in required_columns),
        *(name for _, columns in INVENTORY_TABLES.values() for name in columns),
    ]
    formatted = fill_null_defaults(parcels, non_null_columns).withColumns(
        {
            "loc_zip4": F.lit(""),
            "account_number": coalesce_to_space("account_nbr"),
            "parcel_create_date": format_compact_date("parcel_create_date"),
            "sale_date": format_compact_date("sale_date"),
            "powner_id": F.col("owner_id"),
        }
    )
    return formatted.select(
        *(name for name in schema.names if name != "fmdate"), "edit_dates"
    )


def explode_edit_dates(
    parcels: DataFrame, schema: StructType = EXTRACT_SCHEMA
) -> DataFrame:
    """Explode `edit_dates` into one extract row per date, preserving partitioning and order."""
    exploded = parcels.withColumn("fmdate", F.explode_outer("edit_dates"))
    return exploded.withColumn("fmdate", format_compact_date("fmdate")).select(
        *schema.names
    )


def extract_rows(roll: Roll, schema: StructType = EXTRACT_SCHEMA) -> DataFrame:
    """Return the unsorted extract."""
    return explode_edit_dates(enrich_parcels(roll, schema), schema)


def publish_extract(
    roll: Roll, root: str, schema: StructType = EXTRACT_SCHEMA
) -> DataFrame:
    """Publish the extract as CSV files sorted by district and print key, and return it.

    Edit dates cause most of the fan-out, so they are exploded only after the sort.
    """
    row_id = F.monotonically_increasing_id()
    parcels = checkpoint(enrich_parcels(roll, schema).withColumn("serial", row_id))
    # The extra sort keys let range partitioning split a hot print key or a hot parcel.
    sorted_parcels = parcels.orderBy("swis", "print_key", "parcel_id", "serial")
    publish_delimited(explode_edit_dates(sorted_parcels, schema), root)
    return explode_edit_dates(parcels, schema)


def roll_extract(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the 58-column parcel, assessment and owner extract as sorted CSV, and return it."""
    output_dir = output_dir or new_scratch_path(spark, "extract")
    return publish_extract(read_roll(spark, data_dir), f"{output_dir}/roll_extract")


def roll_extract_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the extract with 22 extra valuation, land, deed, building and utility columns."""
    return extract_rows(read_roll(spark, data_dir), WIDE_EXTRACT_SCHEMA)


def extract_fanout_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each table's fan-out factor for every parcel with multiple extract rows."""
    roll = read_roll(spark, data_dir)
    owners = get_owners_in_year(roll, PRIMARY, roll.current_year)
    tables = {
        "edit_dates": edit_dates(roll).distinct(),
        **_get_multivalued_tables(roll, owners),
    }
    tagged = union_all(
        df.select(*PARCEL_KEY, F.lit(name).alias("side")) for name, df in tables.items()
    )
    factors = tagged.groupBy(*PARCEL_KEY).agg(
        *(
            F.greatest(F.count_if(F.col("side") == name), F.lit(1)).alias(name)
            for name in tables
        )
    )
    return (
        factors.withColumn("extract_rows", F.expr(" * ".join(tables)))
        .filter(F.col("extract_rows") > 1)
        .join(roll.table("parcel").select(*PARCEL_KEY), PARCEL_KEY)
    )
