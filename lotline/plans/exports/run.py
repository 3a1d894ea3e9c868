"""End-to-end export pipeline: cache the sources, update the registry and publish both exports.

Every stage publishes its output atomically and reuses previously published results, so an
interrupted run can be resumed by rerunning it.
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from lotline.parallel import run_concurrently
from lotline.plans.accounts.prior import PriorImport
from lotline.plans.accounts.registry import open_registry
from lotline.plans.exports.addresses import addresses_from_extract
from lotline.plans.exports.imports import (
    build_import_rows,
    build_mail_merge_rows,
    publish_import,
    publish_mail_merge,
    register_addresses,
)
from lotline.plans.feed.pull import address_snapshot, load_addresses, pull_addresses
from lotline.plans.roll.snapshots import (
    CacheMismatchError,
    get_or_create_extract,
    extract_snapshot,
)
from lotline.scratch import checkpoint
from lotline.settings import MAIN_CITY, ImportSettings
from lotline.sources.paged_feed import Feed
from lotline.sources.tables import Roll, read_archived_export, read_roll, read_table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Sources:
    """Input sources for a run. Each is read only if its data is not in a cache or the registry.

    Attributes:
        roll: The assessment roll, backed by files or a database.
        addresses: A paginated feed, or a function that returns a DataFrame of raw features.
        prior_import: A function that returns the rows used to seed a new registry.
    """

    roll: Roll
    addresses: Feed | Callable[[], DataFrame]
    prior_import: Callable[[], DataFrame]

    @classmethod
    def in_folder(cls, spark: SparkSession, data_dir: str) -> "Sources":
        """Create all three sources from a directory of input tables."""
        return cls(
            read_roll(spark, data_dir),
            lambda: read_table(spark, data_dir, "address_feature"),
            lambda: read_archived_export(spark, data_dir, "prior"),
        )


class LoadedSource(NamedTuple):
    """A source's rows and whether they were already cached."""

    rows: DataFrame
    from_cache: bool


class PublishedPaths(NamedTuple):
    """Output directories of a completed run."""

    property_import: str
    mail_merge: str


def load_sources(
    spark: SparkSession,
    sources: Sources,
    cache_dir: str,
    municipality: str | None = MAIN_CITY.municipality,
) -> dict[str, LoadedSource]:
    """Load the 'address' points and the 'roll' extract, populating each cache on a miss.

    Rows are always read back from the cache, even right after it is populated, so the first run
    and later runs see the same values and types. Caches never expire; use a new directory to
    force a refresh.
    """
    points_cache = address_snapshot(spark, f"{cache_dir}/address")
    cached_version = points_cache.folder.latest()
    if cached_version is None:
        if callable(sources.addresses):
            load_addresses(sources.addresses(), points_cache, municipality)
        else:
            pull_addresses(sources.addresses, points_cache, municipality)
    elif cached_version.notes["municipality"] not in (None, municipality):
        raise CacheMismatchError(
            f"{cache_dir} caches only {cached_version.notes['municipality']}"
        )

    extract_cache = extract_snapshot(spark, cache_dir)
    extract_was_cached = extract_cache.exists()
    return {
        "address": LoadedSource(points_cache.read(), cached_version is not None),
        "roll": LoadedSource(
            get_or_create_extract(sources.roll, extract_cache), extract_was_cached
        ),
    }


def run_export(
    spark: SparkSession,
    sources: Sources,
    cache_dir: str,
    output_dir: str,
    run_date: date,
    settings: ImportSettings = MAIN_CITY,
) -> PublishedPaths:
    """Load both sources, persist new account ids, then publish the import and the mail merge."""
    registered_addresses = register_sources(
        spark, sources, cache_dir, output_dir, settings
    )
    return publish_exports(registered_addresses, output_dir, run_date, settings)


def register_sources(
    spark: SparkSession,
    sources: Sources,
    cache_dir: str,
    output_dir: str,
    settings: ImportSettings = MAIN_CITY,
) -> DataFrame:
    """Run the first stage: persist account ids and return the addresses to export."""
    loaded_sources = load_sources(spark, sources, cache_dir, settings.municipality)
    for name, source in loaded_sources.items():
        log.info(
            "%s: %s",
            name,
            "from the cache" if source.from_cache else "pulled and cached",
        )

    registry = open_registry(spark, output_dir, settings)
    if not registry.table.exists():
        registry.seed(PriorImport(sources.prior_import(), settings.id_prefix))
    addresses = addresses_from_extract(
        loaded_sources["address"].rows, loaded_sources["roll"].rows, settings
    )
    return register_addresses(checkpoint(addresses), registry)


def publish_exports(
    registered_addresses: DataFrame,
    output_dir: str,
    run_date: date,
    settings: ImportSettings = MAIN_CITY,
) -> PublishedPaths:
    """Run the second stage: publish the import and the mail merge for registered addresses."""
    import_rows = build_import_rows(registered_addresses, settings)
    mail_merge_rows = build_mail_merge_rows(registered_addresses, settings)
    paths = run_concurrently(
        registered_addresses.sparkSession,
        lambda: publish_import(import_rows, output_dir, run_date, settings),
        lambda: publish_mail_merge(mail_merge_rows, output_dir, settings),
    )
    return PublishedPaths(*paths)
