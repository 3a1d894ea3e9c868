"""Distinct owner counts, top owner portfolios and landlord networks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotline.functions.labels import normalise_mail_address, normalise_owner_name
from lotline.functions.text import is_blank
from lotline.operators.dedup import top_n_per_group
from lotline.operators.graph import find_connected_groups
from lotline.operators.joins import splittable_join, with_group_aggregates
from lotline.plans.roll.ownership import (
    PRIMARY,
    get_ownership_links,
    get_owners_by_type,
    join_parcels_to_current_owner,
)
from lotline.schemas import OWNER_KEY, PARCEL_KEY
from lotline.scratch import checkpoint
from lotline.sources.tables import read_roll

OWNERS_PER_DISTRICT = 10

# HyperLogLog with 2^14 registers has a standard error of 0.8%.
OWNER_SKETCH_BITS = 14


def top_owner_portfolios(
    spark: SparkSession, data_dir: str, top_n: int = OWNERS_PER_DISTRICT
) -> DataFrame:
    """Return each district's top owners by parcel count, with their final-year assessed value."""
    roll = read_roll(spark, data_dir)
    portfolios = (
        join_parcels_to_current_owner(roll)
        .join(roll.in_year("assessment", roll.final_year), PARCEL_KEY, "left")
        .groupBy("swis", normalise_owner_name().alias("owner_name"))
        .agg(
            F.count("*").alias("parcels"),
            F.sum(F.zeroifnull("total_av")).alias("total_av"),
        )
        .filter(F.col("owner_name").isNotNull())
    )
    order = [F.desc("parcels"), F.desc("total_av"), "owner_name"]
    ranked = top_n_per_group(portfolios, ["swis"], order, top_n, "owner_rank")
    return ranked.select("swis", "owner_rank", "owner_name", "parcels", "total_av")


def landlord_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group parcels into connected components by shared owner name or mailing address."""
    name = F.when(~is_blank("owner_last_name"), F.array(normalise_owner_name()))
    address_parts = normalise_mail_address()
    address = F.array_compact(F.array(*address_parts))
    memberships = (
        join_parcels_to_current_owner(read_roll(spark, data_dir))
        .withColumns(address_parts)
        .select(
            F.struct(*PARCEL_KEY).alias("member"),
            F.explode(
                F.array(name, F.when(F.size(address) == len(address_parts), address))
            ).alias("key"),
        )
    )
    networks = checkpoint(find_connected_groups(memberships))
    return with_group_aggregates(networks, ["group"], network_size=F.count("*")).select(
        "member.*",
        *(F.col("group")[column].alias(f"network_{column}") for column in PARCEL_KEY),
        "network_size",
    )


def approx_distinct_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct primary owners per year, by district and overall (null `swis`)."""
    roll = read_roll(spark, data_dir)
    owners = get_owners_by_type(roll, PRIMARY).select(
        *OWNER_KEY, normalise_owner_name().alias("name")
    )
    sketches = (
        splittable_join(
            get_ownership_links(roll),
            owners.filter(F.col("name").isNotNull()),
            OWNER_KEY,
        )
        .groupBy("roll_yr", "swis")
        .agg(F.hll_sketch_agg("name", OWNER_SKETCH_BITS).alias("names"))
    )
    estimate = F.hll_sketch_estimate(F.hll_union_agg("names"))
    grouping_sets = [["roll_yr", "swis"], ["roll_yr"]]
    return sketches.groupingSets(grouping_sets, "roll_yr", "swis").agg(
        estimate.alias("owners")
    )
