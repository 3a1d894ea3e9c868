"""The base dataset for all exports: one row per street address, with its parcel and owner.

Addresses are deduplicated after the parcel join, so an unmatched point cannot displace a matched
one, and before accounts are issued, so dropped points do not consume account numbers.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotline.functions.labels import format_point_street
from lotline.functions.text import blank_to_null, coalesce_to_space
from lotline.operators.dedup import keep_first
from lotline.operators.joins import large_join
from lotline.plans.linking.link import link_points
from lotline.plans.roll.ownership import get_current_owners
from lotline.schemas import BY_PARCEL, PARCEL_KEY
from lotline.settings import MAIN_CITY, ImportSettings
from lotline.sources.features import filter_by_municipality
from lotline.sources.tables import Roll, read_points, read_roll

# Owner columns used in names and mailing labels.
OWNER_COLUMNS = [
    *("owner_first_name", "owner_initial_name", "owner_last_name"),
    *("mail_st_nbr", "prefix_dir", "mail_st_rt", "own_mail_st_suff", "post_dir"),
    *("mail_city", "own_mail_state", "mail_zip", "own_unit_name", "own_unit_nbr"),
]


def select_import_points(points: DataFrame, settings: ImportSettings) -> DataFrame:
    """Select the points in scope for an import, with their output street, city and ZIP."""
    city_override = settings.printed_city
    city = (
        F.upper(blank_to_null("mcdname"))
        if city_override is None
        else F.lit(city_override)
    )
    return (
        filter_by_municipality(points, settings.municipality)
        .select(
            "feed_seq",
            "id",
            "print_key",
            format_point_street().alias("property_street"),
            city.alias("property_city"),
            F.col("zipcode").alias("property_zip"),
        )
        .filter(F.col("property_city").isNotNull())
    )


def street_addresses(
    points: DataFrame, parcels: DataFrame, settings: ImportSettings
) -> DataFrame:
    """Join points to parcels and keep the first matched point per street address."""
    linked_points = link_points(
        select_import_points(points, settings), parcels, settings.match_null_keys
    )
    return keep_first(linked_points, settings.address_key, ["feed_seq"])


def addresses_from_roll(
    points: DataFrame, roll: Roll, settings: ImportSettings
) -> DataFrame:
    """Build street addresses with parcel and owner columns directly from the roll tables.

    This bypasses the extract, whose other tables would only introduce duplicates to remove.
    """
    account = coalesce_to_space("account_nbr").alias("account_number")
    parcels = roll.table("parcel").select(*PARCEL_KEY, "print_key", account)
    return _join_owners(
        street_addresses(points, parcels, settings), get_current_owners(roll)
    )


def addresses_from_extract(
    points: DataFrame, extract: DataFrame, settings: ImportSettings
) -> DataFrame:
    """Build the same rows as `addresses_from_roll` from a stored roll extract."""
    parcels = extract.select(*PARCEL_KEY, "print_key", "account_number")
    owners = keep_first(extract, BY_PARCEL, ["powner_id"])
    return _join_owners(street_addresses(points, parcels, settings), owners)


def read_addresses(
    spark: SparkSession, data_dir: str, settings: ImportSettings = MAIN_CITY
) -> DataFrame:
    """Run `addresses_from_roll` on the input tables in `data_dir`."""
    return addresses_from_roll(
        read_points(spark, data_dir), read_roll(spark, data_dir), settings
    )


def _join_owners(addresses: DataFrame, owners: DataFrame) -> DataFrame:
    # Join owners last to keep their wide rows out of the parcel join and the deduplication.
    owners = owners.select(*PARCEL_KEY, *OWNER_COLUMNS)
    return large_join(addresses, owners, PARCEL_KEY, "left")
