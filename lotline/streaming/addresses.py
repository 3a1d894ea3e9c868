"""Streaming jobs over address features."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotline.plans.accounts.registry import AccountRegistry
from lotline.plans.exports.addresses import select_import_points
from lotline.plans.linking.link import (
    link_to_deduplicated_parcels,
    deduplicate_parcels_by_print_key,
)
from lotline.schemas import BOOLEAN, LONG, PARCEL_KEY, TEXT, struct
from lotline.scratch import checkpoint
from lotline.settings import MAIN_CITY, ImportSettings
from lotline.sources.features import ADDRESS_COLUMNS, decode_points
from lotline.sources.stored import KeyedTable
from lotline.streaming.job import (
    StreamJob,
    fold_into,
    for_each_batch,
    static_side,
    upsert_into,
)

STREETS_SCHEMA = struct(
    property_street=TEXT, feed_seq=LONG, id=LONG, swis=TEXT, parcel_id=LONG, points=LONG
)
RECORD_ACCOUNTS_SCHEMA = struct(
    id=LONG, is_new=BOOLEAN, prior_account_id=TEXT, account_id=TEXT
)


def track_latest_points(features: DataFrame, output_dir: str) -> StreamJob:
    """Upsert the latest version of each address record, along with its delivery count."""
    version = F.struct("feed_seq", *ADDRESS_COLUMNS)
    latest = (
        decode_points(features)
        .groupBy("id")
        .agg(F.max(version).alias("latest"), F.count("*").alias("deliveries"))
        .select("id", "latest.*", "deliveries")
    )
    table_path = f"{output_dir}/latest_points"
    return upsert_into(
        latest, KeyedTable(features.sparkSession, table_path, latest.schema, ["id"])
    )


def track_street_addresses(
    features: DataFrame,
    parcels: DataFrame,
    output_dir: str,
    settings: ImportSettings = MAIN_CITY,
) -> StreamJob:
    """Maintain the first linked point and the point count for each street address in a town.

    The parcel join runs per micro-batch so that adaptive query execution can split a skewed print
    key, which it cannot do in a stateful stream. Parcels are read when the job is built.
    """
    parcels = parcels.select(*PARCEL_KEY, "print_key")
    parcel_lookup = static_side(
        deduplicate_parcels_by_print_key(parcels), ["print_key"]
    )

    def link_batch(batch: DataFrame) -> DataFrame:
        points = checkpoint(select_import_points(decode_points(batch), settings))
        linked = link_to_deduplicated_parcels(
            points, parcel_lookup.read_near(points), settings.match_null_keys
        )
        return linked.withColumn("points", F.lit(1).cast(LONG)).select(
            *STREETS_SCHEMA.names
        )

    def aggregate_by_street(df: DataFrame) -> DataFrame:
        first_point = F.min(F.struct("feed_seq", "id", *PARCEL_KEY)).alias("first")
        streets = df.groupBy("property_street").agg(
            first_point, F.sum("points").alias("points")
        )
        return streets.select("property_street", "first.*", "points")

    table_path = f"{output_dir}/street_addresses"
    table = KeyedTable(
        features.sparkSession,
        table_path,
        STREETS_SCHEMA,
        ["property_street"],
        read_by_key=True,
    )
    return fold_into(features, table, link_batch, aggregate_by_street)


def issue_account_ids(
    features: DataFrame, registry: AccountRegistry, output_dir: str
) -> StreamJob:
    """Assign each incoming record an account ID from a seeded registry and upsert the mapping.

    The registry is saved first, so replays are idempotent: a replayed batch finds its records
    already registered and issues no new IDs.
    """
    table_path = f"{output_dir}/record_accounts"
    table = KeyedTable(
        features.sparkSession, table_path, RECORD_ACCOUNTS_SCHEMA, ["id"]
    )

    def upsert_accounts(batch: DataFrame, batch_id: int) -> None:
        is_new = F.col("issued_in") > 0
        accounts = registry.accounts_of(batch, batch_id=batch_id).select(
            F.col("county_record_id").alias("id"),
            is_new.alias("is_new"),
            F.when(~is_new, F.col("account_id")).alias("prior_account_id"),
            "account_id",
        )
        table.upsert(accounts)

    return for_each_batch(features.select("feed_seq", "id"), table, upsert_accounts)
