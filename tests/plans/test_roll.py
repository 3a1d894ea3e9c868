"""Tests for roll snapshots, orphan quarantine and the query plans of the roll jobs."""

import re
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from lotline.plans.roll import (
    primary_owners,
    roll_extract,
    roll_integrity_check,
    roll_street_lookup,
    sql,
)
from lotline.plans.roll.extract import enrich_parcels, explode_edit_dates
from lotline.plans.roll.snapshots import (
    YearPartitionedTable,
    get_or_create_extract,
    extract_snapshot,
    refresh_extract,
)
from lotline.schemas import ASSESSMENT
from lotline.sources.tables import read_roll, read_table
from lotline.sources.versions import VersionedFolder
from tests.counties import read_county, write_county
from tests.support import (
    assert_matches_sql,
    to_multiset,
    configured,
    get_physical_plan,
    recorded_plans,
)


def test_skewed_parcel_handling_produces_same_extract(spark, odd_county):
    parcels_df = enrich_parcels(read_roll(spark, odd_county), crowded_rows=9)
    assert "LeftAnti" in get_physical_plan(parcels_df)
    assert_matches_sql(explode_edit_dates(parcels_df), odd_county, sql.ROLL_EXTRACT)


def test_incremental_refresh_matches_full_extract(
    spark, odd_county, tmp_path, monkeypatch
):
    cutoff = datetime(2024, 1, 1)
    tables = read_county(odd_county)
    tables["track_mgr"] = [
        edit
        for edit in tables["track_mgr"]
        if (edit["last_modified"] or datetime.min) < cutoff
    ]
    snapshot = extract_snapshot(spark, str(tmp_path / "cache"))
    stale_roll = read_roll(spark, write_county(tmp_path / "stale", **tables))
    stale_rows = to_multiset(get_or_create_extract(stale_roll, snapshot))

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(snapshot.folder, "publish", lambda *_, **__: 1 / 0)
        refresh_extract(read_roll(spark, odd_county), snapshot, cutoff)
    assert to_multiset(snapshot.read()) == stale_rows

    for _ in range(2):
        refresh_extract(read_roll(spark, odd_county), snapshot, cutoff)
        assert_matches_sql(snapshot.read(), odd_county, sql.ROLL_EXTRACT)


def test_refresh_requires_cached_extract_for_same_year(spark, odd_county, tmp_path):
    snapshot = extract_snapshot(spark, str(tmp_path))
    roll = read_roll(spark, odd_county)
    with pytest.raises(FileNotFoundError):
        refresh_extract(roll, snapshot, datetime(2024, 1, 1))
    snapshot.replace(snapshot.scan([]), roll_year=2023)
    with pytest.raises(ValueError, match="of 2023, not 2024"):
        refresh_extract(roll, snapshot, datetime(2024, 1, 1))


def test_street_lookup_skips_source_on_cache_hit(spark, odd_county, tmp_path):
    roll_street_lookup(spark, odd_county, cache_dir=str(tmp_path))
    result_df = roll_street_lookup(spark, "no such folder", "Elm", str(tmp_path))
    assert "EqualTo(loc_st_name,Elm)" in get_physical_plan(result_df)
    assert_matches_sql(
        result_df, odd_county, f"FROM ({sql.ROLL_EXTRACT}) WHERE loc_st_name = 'Elm'"
    )


def test_reloading_year_leaves_other_partitions_unchanged(spark, odd_county, tmp_path):
    assessments_df = read_table(spark, odd_county, "assessment")
    partitioned_table = YearPartitionedTable(spark, str(tmp_path), ASSESSMENT)
    assert (
        partitioned_table.load(assessments_df.filter("roll_yr < 2024 OR active = 'A'"))[
            -1
        ]
        == 2024
    )

    def get_prior_year_mtimes():
        prior_year_dirs = (
            Path(path)
            for year, path in partitioned_table.paths().items()
            if year < 2024
        )
        return {
            file: file.stat().st_mtime_ns
            for path in prior_year_dirs
            for file in path.iterdir()
        }

    original_mtimes = get_prior_year_mtimes()
    for _ in range(2):
        assert partitioned_table.load(assessments_df.filter("roll_yr = 2024")) == [2024]
        assert to_multiset(partitioned_table.read()) == to_multiset(assessments_df)
    assert get_prior_year_mtimes() == original_mtimes
    assert to_multiset(partitioned_table.read([2022])) == to_multiset(
        assessments_df.filter("roll_yr = 2022")
    )


def test_orphan_rows_are_quarantined_with_all_columns(spark, tmp_path):
    valid_key = {"swis": "1", "parcel_id": 1}
    orphan_key = {"swis": "2", "parcel_id": 1}
    link = {"owner_id": 5, "roll_yr": 2024}
    county = write_county(
        tmp_path / "county",
        parcel=[valid_key],
        deed_ref=[
            valid_key | {"book": "A"},
            orphan_key | {"book": "B"},
            orphan_key | {"book": "B"},
        ],
        parcel_to_owner=[valid_key | link, orphan_key | link],
    )
    report_df = roll_integrity_check(spark, county, str(tmp_path))
    assert report_df.filter(F.col("table_name") == "deed_ref").first() == (
        "deed_ref",
        3,
        2,
        1,
        0,
    )

    [path] = VersionedFolder(spark, f"{tmp_path}/orphans").current().paths
    assert to_multiset(
        spark.read.parquet(path).select("table_name", "reason", "swis", "book")
    ) == to_multiset(
        [("deed_ref", "unknown_parcel", "2", "B")] * 2
        + [("parcel_to_owner", "unknown_parcel", "2", None)]
        + [("parcel_to_owner", "unknown_owner", "1", None)]
    )


def test_primary_owners_pushes_down_filters_and_prunes_columns(spark, odd_county):
    with configured(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
        plan = get_physical_plan(primary_owners(spark, odd_county))
    for predicate in ("roll_yr,2024", "ranking_by_roll_yr,1", "owner_type,P"):
        assert f"EqualTo({predicate})" in plan
    assert not re.search("ReadSchema: .*mail_city", plan)


def test_extract_pushes_down_year_and_site_filters_and_scans_owners_once(
    spark, odd_county
):
    full_metadata_conf = {"spark.sql.maxMetadataStringLength": "10000"}
    with configured(spark, full_metadata_conf), recorded_plans(spark) as plans:
        roll_extract(spark, odd_county)
    scans = re.findall(
        r"FileScan .*/(\w+)\.parquet\].*PushedFilters: (.*)", "\n".join(plans)
    )
    expected_predicates = {
        "land": "site_nbr,0",
        "site": "site_nbr,1",
        "res_bldg": "site_nbr,1",
        "parcel_to_owner": "ranking_by_roll_yr,1",
    }
    for table_name, predicate in expected_predicates.items():
        pushed_filters = [
            filters for scanned_table, filters in scans if scanned_table == table_name
        ]
        assert pushed_filters and all(
            predicate in filters and "roll_yr,2024" in filters
            for filters in pushed_filters
        )
    assert [scanned_table for scanned_table, _ in scans].count("roll_owner") == 1


def test_current_year_can_be_pinned(spark):
    roll = read_roll(spark, "no such folder", year=2021)
    assert (roll.current_year, roll.final_year) == (2021, 2020)


def test_extract_uses_parcel_id_as_leading_join_key_without_broadcast(
    spark, odd_county
):
    with recorded_plans(spark) as plans:
        roll_extract(spark, odd_county)
    plan_text = "\n".join(plans)
    assert "SortMergeJoin [parcel_id" in plan_text
    assert "SortMergeJoin [swis" not in plan_text
    assert "BroadcastExchange" not in plan_text
