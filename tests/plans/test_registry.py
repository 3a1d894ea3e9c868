"""Tests that account IDs are stable, unique and issued without gaps."""

import pytest

from lotline.plans.accounts import assign_stable_ids
from lotline.plans.accounts.prior import PriorImport
from lotline.plans.accounts.registry import open_registry
from lotline.settings import MAIN_CITY, ImportSettings
from lotline.sources.versions import VersionedFolder
from tests.counties import feature, make_prior_export_row, write_county
from tests.support import to_multiset, table


def make_seeded_registry(spark, output_dir, *prior_rows, settings=MAIN_CITY):
    rows = [(row_seq, *row) for row_seq, row in enumerate(prior_rows)]
    registry = open_registry(spark, str(output_dir), settings)
    registry.seed(
        PriorImport(
            table(spark, "row_seq long, county_record_id long, account_id string", rows)
        )
    )
    return registry


def points(spark, *record_ids):
    return table(spark, "feed_seq long, id long", enumerate(record_ids))


def accounts(registry, version=None):
    return to_multiset(registry.read(version).select("county_record_id", "account_id"))


def test_existing_ids_are_preserved_and_new_ids_are_sequential(spark, tmp_path):
    registry = make_seeded_registry(spark, tmp_path, (1, "TRN9"), (2, "TRN10"))
    assert registry.issue(points(spark, 2, 8, 1, 7, 8)) == 2
    assert accounts(registry) == to_multiset(
        [(1, "TRN9"), (2, "TRN10"), (8, "TRN11"), (7, "TRN12")]
    )
    assert accounts(registry, version=0) == to_multiset([(1, "TRN9"), (2, "TRN10")])


@pytest.mark.parametrize("lost_row", [(1, "TRN50"), (None, "TRN50")])
def test_orphaned_account_id_is_not_reissued(spark, tmp_path, lost_row):
    registry = make_seeded_registry(spark, tmp_path, lost_row, (1, "TRN3"))
    assert registry.issue(points(spark, 1)) == 0
    open_registry(spark, str(tmp_path)).issue(points(spark, 2))
    assert accounts(registry) == to_multiset([(1, "TRN3"), (2, "TRN51")])


def test_empty_registry_starts_at_one_and_supports_unprefixed_ids(spark, tmp_path):
    registry = make_seeded_registry(
        spark, tmp_path, settings=ImportSettings(prefix_new_ids=False)
    )
    registry.issue(points(spark, 5))
    assert accounts(registry) == to_multiset([(5, "1")])


def test_null_record_id_raises_without_issuing_ids(spark, tmp_path):
    registry = make_seeded_registry(spark, tmp_path)
    with pytest.raises(Exception, match="has no id"):
        registry.issue(points(spark, 5, None))
    assert not accounts(registry)


def test_invalid_prior_rows_are_quarantined_with_reason(spark, tmp_path):
    registry = make_seeded_registry(
        spark, tmp_path, (1, "TRN1"), (None, "TRN2"), (1, None), (1, "TRN3A")
    )
    [path] = VersionedFolder(spark, registry.quarantine).current().paths
    assert to_multiset(
        spark.read.parquet(path).select("row_seq", "reason")
    ) == to_multiset(
        [(1, "no_record_id"), (2, "no_account_id"), (3, "malformed_account_id")]
    )
    assert accounts(registry) == to_multiset([(1, "TRN1")])


def test_ids_are_stable_when_feed_changes_between_runs(spark, tmp_path):
    def assign_ids(run_name, *record_ids):
        features = [feature(seq, record_id) for seq, record_id in enumerate(record_ids)]
        prior_rows = [make_prior_export_row(1, 1, "TRN7")]
        county = write_county(
            tmp_path / run_name, address_feature=features, export_row=prior_rows
        )
        return to_multiset(assign_stable_ids(spark, county, str(tmp_path / "output")))

    assert assign_ids("june", 30, 20) == to_multiset(
        [(30, "TRN8", True), (20, "TRN9", True)]
    )
    assert assign_ids("july", 10, 20) == to_multiset(
        [(10, "TRN10", True), (20, "TRN9", False)]
    )
    assert open_registry(spark, str(tmp_path / "output")).read().count() == 4
