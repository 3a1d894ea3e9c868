"""The account registry, which maps each county address record to its account id.

The consuming application keys cases by account id, so an id must never be reassigned to another
record or issued twice. The registry is therefore append-only. Each version appends the newly issued
ids and stores the highest number issued so far as a high-water mark.
"""

from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lotline.functions.keys import ACCOUNT_PREFIX, prefixed_key
from lotline.operators.joins import semi_join
from lotline.operators.numbering import with_row_number
from lotline.parallel import run_concurrently
from lotline.plans.accounts.prior import PriorImport, read_prior_import
from lotline.schemas import INT, LONG, TEXT, struct
from lotline.scratch import checkpoint, new_scratch_path
from lotline.settings import MAIN_CITY, ImportSettings
from lotline.sources.features import filter_by_municipality
from lotline.sources.stored import StoredTable, publish_table
from lotline.sources.tables import read_points, read_table
from lotline.sources.versions import Version

ACCOUNTS_SCHEMA = struct(county_record_id=LONG, account_id=TEXT, account_number=LONG)
REGISTRY_SCHEMA = struct(
    county_record_id=LONG, account_id=TEXT, account_number=LONG, issued_in=INT
)

DATABASE_TABLE = "account_registry"

_RECORD_KEY = ["county_record_id"]


def assign_new_accounts(
    points: DataFrame,
    existing_accounts: DataFrame,
    highest_number: int,
    prefix: str = ACCOUNT_PREFIX,
) -> DataFrame:
    """Assign accounts to unregistered ids in `points`, in order of first appearance in the feed."""
    records = points.groupBy(F.col("id").alias("county_record_id")).agg(
        F.min("feed_seq").alias("first_delivery")
    )
    # An anti join would be pushed down below the aggregation and process every duplicate row.
    new_records = (
        records.join(
            existing_accounts.select("county_record_id", "account_id"),
            "county_record_id",
            "left",
        )
        .filter(F.col("account_id").isNull())
        .drop("account_id")
    )
    numbered_df = with_row_number(
        new_records, ["first_delivery", "county_record_id"], "position"
    )
    number = F.col("position") + highest_number
    record_id = F.coalesce(
        "county_record_id", F.raise_error("an address record has no id")
    )
    return numbered_df.select(
        record_id.alias("county_record_id"),
        prefixed_key(prefix, number).alias("account_id"),
        number.alias("account_number"),
    )


class AccountRegistry:
    """Versioned account registry stored at `root`. New ids are `prefix` followed by a number."""

    def __init__(self, spark: SparkSession, root: str, prefix: str = ACCOUNT_PREFIX):
        self.table = StoredTable(
            spark, f"{root}/accounts", REGISTRY_SCHEMA, lookup_keys=_RECORD_KEY
        )
        self.quarantine = f"{root}/quarantine"
        self.prefix = prefix

    def seed(self, prior: PriorImport) -> None:
        """Write the prior import as version 0 and quarantine invalid rows. No-op once seeded."""
        if self.table.exists():
            return
        part_path, highest_number, _ = run_concurrently(
            self.table.spark,
            lambda: self.table.write_part(
                prior.accounts().withColumn("issued_in", F.lit(0))
            ),
            lambda: prior.highest_number().first()[0],
            lambda: publish_table(prior.unusable(), self.quarantine),
        )
        self.table.publish([part_path], None, highest_number=highest_number)

    def read(self, version: int | None = None) -> DataFrame:
        """Return one row per record as of `version`, which defaults to the latest."""
        return self.table.read(
            None if version is None else self.table.folder.version(version)
        )

    def issue(self, points: DataFrame, **metadata: Any) -> int:
        """Commit a version with an account for every `id` in `points`; return how many are new.

        Only new accounts are written. The commit is atomic, so an interrupted job issues none. If
        a concurrent job commits first, this one fails instead of issuing duplicate numbers.
        """
        base_version = self.table.folder.current()
        return self._issue(
            points, self.table.read(base_version), base_version, metadata
        )[1]

    def accounts_of(self, points: DataFrame, **metadata: Any) -> DataFrame:
        """Like `issue`, for a small batch: look up only its ids, once, and return their rows."""
        base_version = self.table.folder.current()
        records = checkpoint(
            points.groupBy("id").agg(F.min("feed_seq").alias("feed_seq"))
        )
        keys_df = records.select("id").toDF(*_RECORD_KEY)
        existing_accounts = checkpoint(
            semi_join(self.table.read_near(keys_df, base_version), keys_df, _RECORD_KEY)
        )
        return existing_accounts.unionByName(
            self._issue(records, existing_accounts, base_version, metadata)[0]
        )

    def _issue(
        self,
        points: DataFrame,
        existing_accounts: DataFrame,
        base_version: Version,
        metadata: dict[str, Any],
    ) -> tuple[DataFrame, int]:
        highest_number = base_version.notes["highest_number"]
        new_accounts = assign_new_accounts(
            points, existing_accounts, highest_number, self.prefix
        )

        observation = Observation()
        path = self.table.write_part(
            new_accounts.withColumn(
                "issued_in", F.lit(base_version.number + 1)
            ).observe(observation, F.count("*").alias("accounts"))
        )
        issued_count = observation.get["accounts"]
        paths = [*base_version.paths, path] if issued_count else base_version.paths
        self.table.publish(
            paths,
            base_version,
            **metadata,
            highest_number=highest_number + issued_count,
        )
        return self.table.scan([path]), issued_count


def open_registry(
    spark: SparkSession, output_dir: str, settings: ImportSettings = MAIN_CITY
) -> AccountRegistry:
    """Open the registry for the exports in `output_dir`."""
    prefix = settings.id_prefix if settings.prefix_new_ids else ""
    return AccountRegistry(spark, f"{output_dir}/registry", prefix)


def open_seeded_registry(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    settings: ImportSettings = MAIN_CITY,
) -> AccountRegistry:
    """Open the registry in `output_dir`, seeding it from the archived prior import if it is new."""
    registry = open_registry(
        spark, output_dir or new_scratch_path(spark, "accounts"), settings
    )
    registry.seed(read_prior_import(spark, data_dir, settings.id_prefix))
    return registry


def id_registry(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each record's account from the prior import and quarantine the invalid rows."""
    prior = read_prior_import(spark, data_dir)
    publish_table(
        prior.unusable(),
        f"{output_dir or new_scratch_path(spark, 'accounts')}/quarantine",
    )
    return prior.accounts().select(
        "county_record_id", "row_seq", "account_id", "account_number"
    )


def assign_stable_ids(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign each address record its existing account id, or the next one in the sequence."""
    registry = open_seeded_registry(spark, data_dir, output_dir)
    features = read_table(spark, data_dir, "address_feature")
    registry.issue(features)
    current_version = registry.table.folder.current().number
    accounts = registry.read().select(
        F.col("county_record_id").alias("id"),
        "account_id",
        (F.col("issued_in") == current_version).alias("is_new"),
    )
    return features.select("id").distinct().join(accounts, "id")


def registry_successive_runs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Issue accounts for the city, then the county, then the county again to show idempotency."""
    registry = open_seeded_registry(spark, data_dir, output_dir)
    city_points = filter_by_municipality(
        read_points(spark, data_dir), MAIN_CITY.municipality
    )
    county_points = read_table(spark, data_dir, "address_feature")
    for points in (city_points, county_points, county_points):
        registry.issue(points)
    return registry.read().drop("account_number")
