"""Tests for paginated feed ingestion. The service is stubbed, so no network access is needed."""

import json
import re
from dataclasses import dataclass
from datetime import datetime
from pathlib import Path
from urllib.parse import parse_qsl, urlsplit

import pytest

from lotline.plans.feed.checks import feed_schema_drift, reconcile_deliveries
from lotline.plans.feed.landing import profile_landed_tables, land_sources
from lotline.plans.feed.pull import address_snapshot, pull_addresses
from lotline.schemas import ROLL_TABLES
from lotline.sources.features import decode_all_properties
from lotline.sources.paged_feed import (
    FeatureService,
    FeedError,
    SavedPageFeed,
    http_get,
)
from lotline.sources.tables import read_roll, read_table
from lotline.sources.versions import VersionedFolder
from tests.counties import feature, write_county
from tests.support import to_multiset, get_physical_plan

URL = "https://feed.invalid/query"
TOWN = "D'ARVENY"

FEATURES = [
    {
        "id": feature_id,
        "geometry": {"type": "Point", "coordinates": [-39.5, 30.25]},
        "properties": {
            "MCDNAME": TOWN if feature_id < 7 else "KELMARSK",
            "ZIPCODE": "00101",
        }
        | ({"FLOORS": [2, "2", 2.5][feature_id % 3]} if feature_id > 4 else {}),
    }
    for feature_id in range(9)
]


@dataclass
class StubService:
    """Stub feature service. The page at offset `short_at` is returned with one feature missing."""

    short_at: int | None = None

    def __call__(self, url, timeout):
        params = dict(parse_qsl(urlsplit(url).query))
        matching = {"1=1": FEATURES, "MCDNAME='D''ARVENY'": FEATURES[:7]}.get(
            params["where"], []
        )
        if params.get("returnCountOnly") == "true":
            return json.dumps({"count": len(matching)})
        assert params["outFields"] == "*"
        offset = int(params["resultOffset"])
        page = matching[offset:][: int(params["resultRecordCount"])]
        features = page[:-1] if offset == self.short_at else page
        return json.dumps({"type": "FeatureCollection", "features": features})


def make_feature_service(fetch):
    return FeatureService(URL, page_size=3, connections=2, first_pause=0, fetch=fetch)


@pytest.fixture
def snapshot(spark, tmp_path):
    return address_snapshot(spark, str(tmp_path / "address"))


@pytest.mark.parametrize(
    ("municipality", "count"), [(TOWN, 7), (None, 9), ("NOWHERE", 0)]
)
def test_pulls_all_pages_in_order(snapshot, municipality, count):
    pull_addresses(make_feature_service(StubService()), snapshot, municipality)
    pulled_df = snapshot.read().select(
        "page_offset", "feed_seq", "id", "zipcode", "longitude"
    )
    assert to_multiset(pulled_df) == to_multiset(
        (n // 3 * 3, n + 1, n, "00101", -39.5) for n in range(count)
    )


@pytest.mark.parametrize(
    ("short_at", "problem"), [(3, "offset 3"), (6, "loaded 6 of 7")]
)
def test_incomplete_pull_publishes_nothing_and_can_be_retried(
    snapshot, short_at, problem
):
    with pytest.raises(FeedError, match=problem):
        pull_addresses(make_feature_service(StubService(short_at)), snapshot, TOWN)
    assert not snapshot.exists()
    pull_addresses(make_feature_service(StubService()), snapshot, TOWN)
    assert snapshot.read().count() == 7


def test_warn_mode_logs_count_mismatch_and_continues(snapshot, caplog):
    pull_addresses(
        make_feature_service(StubService(short_at=0)), snapshot, TOWN, "warn"
    )
    assert "loaded 6 of 7" in caplog.text
    assert snapshot.read().count() == 6


def test_retries_requests_up_to_max_attempts(spark):
    responses = iter(
        [TimeoutError(), '{"error": {"code": 500}}', "<html>", '{"count": 5}']
    )

    def flaky_fetch(url, timeout):
        response = next(responses, ConnectionError("refused"))
        if isinstance(response, Exception):
            raise response
        return response

    assert make_feature_service(flaky_fetch).count(spark, None) == 5
    with pytest.raises(FeedError, match="4 attempts.*refused"):
        make_feature_service(flaky_fetch).count(spark, None)


def test_http_get_decodes_utf8(tmp_path):
    (tmp_path / "page.json").write_text('"青"', encoding="utf-8")
    assert http_get((tmp_path / "page.json").as_uri(), timeout=1) == '"青"'


def test_pulls_addresses_from_saved_pages(snapshot, tmp_path):
    saved_feed = SavedPageFeed(str(tmp_path / "saved"), page_size=4)
    scope_dir = Path(saved_feed.scope(TOWN))
    for offset in (0, 4):
        page_path = scope_dir / "pages" / f"page_offset={offset}" / "page.json"
        page_path.parent.mkdir(parents=True)
        page_path.write_text(
            json.dumps({"features": FEATURES[:7][offset:][:4]}, indent=2)
        )
    (scope_dir / "count.json").write_text('{"count": 7}')
    pull_addresses(saved_feed, snapshot, TOWN)
    assert to_multiset(snapshot.read().select("feed_seq", "id")) == to_multiset(
        (n + 1, n) for n in range(7)
    )


def test_duplicate_deliveries_raise_in_fail_mode_and_log_in_warn_mode(
    spark, tmp_path, caplog
):
    county = write_county(
        tmp_path, address_feature=[feature(1, 5), feature(2, 5), feature(3, 6)]
    )
    features_df = read_table(spark, county, "address_feature")
    with pytest.raises(FeedError):
        reconcile_deliveries(features_df, "fail")
    assert reconcile_deliveries(features_df, "warn").collect() == [
        ("MAIN CITY", 2, 3, 1, 0, False)
    ]
    assert "3 rows for 2 records" in caplog.text


def test_duplicate_json_key_uses_last_value(spark, tmp_path):
    properties = (
        '{"ST_NAME": "A", "ST_NAME": "B", "UNIT": "1", "UNIT": null, "st_number": 1}'
    )
    county = write_county(
        tmp_path, address_feature=[feature(1, 1) | {"properties": properties}]
    )
    point = decode_all_properties(read_table(spark, county, "address_feature")).first()
    assert (point.st_name, point.unit, point.st_number) == ("B", None, None)


def test_decoding_preserves_number_formatting_and_rejects_malformed_json(
    spark, tmp_path
):
    # All payloads except the first are intentionally malformed.
    payloads = [
        '{"PRINTKEY": "a\\":1.50,", "ST_NUMBER": 1.50, "UNIT": {"A":[true,-1e3,7]}, "X": false}',
        *(
            f'{{"PRINTKEY": "A"}}{suffix}'
            for suffix in (',"x":1', "}]", '},{"object":{}', ",{}", "]")
        ),
        '{"PRINTKEY": "A", "ST_NUMBER": 01.5}',
    ]
    features = [
        feature(i, i) | {"properties": payload} for i, payload in enumerate(payloads)
    ]
    county = write_county(tmp_path, address_feature=features)
    points_df = decode_all_properties(read_table(spark, county, "address_feature"))
    assert to_multiset(
        points_df.select("print_key", "st_number", "unit")
    ) == to_multiset(
        [('a":1.50,', "1.50", '{"A":[true,-1e3,7]}'), *[(None, None, None)] * 6]
    )


def test_landing_preserves_unknown_fields_and_publishes_atomically(
    spark, odd_county, tmp_path
):
    roll = read_roll(spark, odd_county)
    with pytest.raises(FeedError, match="offset 3"):
        land_sources(
            spark, make_feature_service(StubService(short_at=3)), roll, str(tmp_path)
        )
    assert VersionedFolder(spark, str(tmp_path)).latest() is None

    landing_dir = land_sources(
        spark, make_feature_service(StubService()), roll, str(tmp_path)
    )
    assert to_multiset(read_table(spark, landing_dir, "track_mgr")) == to_multiset(
        roll.table("track_mgr")
    )
    assert to_multiset(
        feed_schema_drift(spark, landing_dir).filter("field_path = 'FLOORS'")
    ) == to_multiset([("FLOORS", "number", 3, 6), ("FLOORS", "string", 1, 8)])
    assert ("address_feature", "properties.FLOORS", 9, 4, 3) in to_multiset(
        profile_landed_tables(spark, landing_dir)
    )


def test_profiling_does_not_cast_numbers_or_timestamps_to_string(spark, tmp_path):
    edits = [{"swis": "1", "parcel_id": i % 3} for i in range(5)]
    profile_df = profile_landed_tables(spark, write_county(tmp_path, track_mgr=edits))
    assert not re.search(
        r"cast\((parcel_id|last_modified)#\w+ as string", get_physical_plan(profile_df)
    )
    assert to_multiset(
        profile_df.filter("table_name = 'track_mgr'").drop("table_name")
    ) == to_multiset(
        [("swis", 5, 5, 1), ("parcel_id", 5, 5, 3), ("last_modified", 5, 0, 0)]
    )


def test_profiling_shares_scans_and_avoids_count_only_scans(spark, odd_county):
    plan = get_physical_plan(profile_landed_tables(spark, odd_county))
    scans = [
        re.sub(r"#\w+", "", columns)
        for columns in re.findall(r"FileScan parquet \[(.*?)\]", plan)
    ]
    assert all(scans)
    assert ",".join(ROLL_TABLES["land"].names) in scans
    assert "last_modified" in scans
    # The three wide tables and the two with timestamps are scanned twice, for different columns.
    assert len(scans) == len([*ROLL_TABLES, "address_feature"]) + 5


def test_profiling_handles_nulls_blanks_duplicates_and_empty_tables(spark, tmp_path):
    deed = {"swis": "1", "parcel_id": 1, "counter": 1, "book": "", "page": None}
    deeds = [deed, deed, deed | {"counter": 0, "book": "1"}, {}]
    edits = [
        {"last_modified": datetime(2024, 3, 10, 2, 30, 0, micros)}
        for micros in (0, 1, 1)
    ]
    features = [feature(1, 7, UNIT=None), feature(2, 7, UNIT=1), {"feed_seq": 3}]
    county = write_county(
        tmp_path, deed_ref=deeds, track_mgr=edits, address_feature=features
    )
    column_stats = {
        row[:2]: row[2:] for row in profile_landed_tables(spark, county).collect()
    }

    assert [column_stats["deed_ref", name] for name in deed] == [
        *[(4, 3, 1)] * 2,
        *[(4, 3, 2)] * 2,
        (4, 0, 0),
    ]
    assert column_stats["track_mgr", "last_modified"] == (3, 3, 2)
    assert column_stats["address_feature", "id"] == (3, 2, 1)
    assert column_stats["address_feature", "geometry.coordinates"] == (3, 0, 0)
    assert column_stats["address_feature", "properties.UNIT"] == (3, 1, 1)
    assert {column_stats["land", name] for name in ROLL_TABLES["land"].names} == {
        (0, 0, 0)
    }
