"""Tests for export job output and failure recovery."""

import re
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from lotline.plans.accounts.registry import open_registry
from lotline.plans.exports import (
    account_table_upsert,
    county_wide_import,
    property_import,
    run,
    sql,
)
from lotline.plans.exports.account_table import (
    ACCOUNT_TABLE_SCHEMA,
    RECORD_ID_COLUMN,
    upsert_import,
)
from lotline.plans.exports.addresses import read_addresses
from lotline.plans.exports.imports import IMPORT_SCHEMA, MAIL_MERGE_SCHEMA
from lotline.plans.exports.letters import bundle_streets
from lotline.plans.exports.refresh import refresh_export
from lotline.plans.steps.sql import IMPORT_AS_WRITTEN, MAIL_MERGE_AS_WRITTEN
from lotline.settings import ImportSettings
from lotline.sources.delimited import TAB, read_delimited
from lotline.sources.stored import KeyedTable
from lotline.sources.tables import Roll
from lotline.sources.versions import VersionedFolder
from tests.counties import feature, make_prior_export_row, write_county
from tests.support import (
    assert_matches_sql,
    to_multiset,
    get_physical_plan,
    recorded_plans,
    run_sql,
    table,
)

RUN_DATE = date(2024, 7, 1)


def unreachable(*_):
    raise ConnectionError("the source is down")


def get_published_import(spark, output_dir):
    return VersionedFolder(spark, f"{output_dir}/property_import_7-1-2024").current()


@pytest.fixture(scope="module")
def untidy_county(tmp_path_factory):
    """Synthetic data with duplicate roll rows, a record on two streets, and null keys and strings."""
    key = {"swis": "1", "parcel_id": 1}
    owner = key | {"owner_id": 4, "owner_type": "P", "owner_last_name": "Lee"}
    return write_county(
        tmp_path_factory.mktemp("untidy"),
        parcel=[key | {"print_key": "A"}] * 2
        + [key | {"parcel_id": 2, "print_key": "B"}],
        assessment=[key | {"roll_yr": 2024}],
        roll_owner=[owner] * 2,
        parcel_to_owner=[
            key | {"owner_id": 4, "roll_yr": 2024, "ranking_by_roll_yr": 1}
        ]
        * 2,
        address_feature=[
            feature(1, 10, ST_NAME="ELM", PRINTKEY="A"),
            feature(2, 10, ST_NAME="OAK", PRINTKEY="B"),
            feature(3, 11, PRINTKEY="B"),
            feature(4, 12, ST_NAME="ASH"),
            feature(5, 13, ST_NAME="ELM", PRINTKEY="A", MCDNAME=" kelmarsk"),
            feature(6, 14, ST_NAME="FIR", PRINTKEY="A", MCDNAME=None),
        ],
        export_row=[
            make_prior_export_row(1, 11, "TRN1", owner_last_name="Roe"),
            make_prior_export_row(2, 12, "TRN2", owner_last_name="Poe"),
            make_prior_export_row(3, None, "TRN3"),
        ],
    )


def test_rerun_replaces_import_without_issuing_new_ids(spark, odd_county, tmp_path):
    first_result = to_multiset(
        property_import(spark, odd_county, str(tmp_path), RUN_DATE)
    )
    registry_rows = to_multiset(open_registry(spark, str(tmp_path)).read())
    assert (
        to_multiset(property_import(spark, odd_county, str(tmp_path), RUN_DATE))
        == first_result
    )
    assert to_multiset(open_registry(spark, str(tmp_path)).read()) == registry_rows

    [path] = get_published_import(spark, tmp_path).paths
    assert_matches_sql(
        read_delimited(spark, path, IMPORT_SCHEMA, TAB), odd_county, IMPORT_AS_WRITTEN
    )


def test_county_wide_import_is_partitioned_by_municipality(spark, odd_county, tmp_path):
    county_wide_import(spark, odd_county, str(tmp_path), RUN_DATE)
    [path] = get_published_import(spark, tmp_path).paths
    partition_counts = [
        read_delimited(spark, str(partition_dir), IMPORT_SCHEMA, TAB)
        .groupBy("property_city")
        .count()
        .collect()
        for partition_dir in Path(path).glob("municipality=*")
    ]
    counts_sql = (
        f"SELECT property_city, count(*) FROM ({sql.COUNTY_WIDE_IMPORT}) GROUP BY ALL"
    )
    assert to_multiset(row for [row] in partition_counts) == to_multiset(
        run_sql(odd_county, counts_sql)
    )


def test_import_files_and_result_reuse_one_account_join(spark, untidy_county):
    with recorded_plans(spark) as plans:
        import_df = county_wide_import(spark, untidy_county)
    assert "Join" not in plans[-1] + get_physical_plan(import_df)
    columns = ("county_record_id", "account_id", "property_city", "property_street")
    assert to_multiset(import_df.select(*columns, "owner_last_name")) == to_multiset(
        [
            ("10", "TRN4", "MAIN CITY", "ELM", "Lee"),
            ("10", "TRN4", "MAIN CITY", "OAK", None),
            ("11", "TRN1", "MAIN CITY", "", None),
            ("13", "TRN5", "KELMARSK", "ELM", "Lee"),
        ]
    )


def test_export_resumes_from_cache_after_source_failures(spark, odd_county, tmp_path):
    cache_dir = str(tmp_path / "cache")
    output_dir = str(tmp_path / "output")
    sources = run.Sources.in_folder(spark, odd_county)

    with pytest.raises(ConnectionError):
        run.run_export(
            spark,
            replace(sources, roll=Roll(unreachable)),
            cache_dir,
            output_dir,
            RUN_DATE,
        )
    run.register_sources(
        spark, replace(sources, addresses=unreachable), cache_dir, output_dir
    )
    registry_rows = to_multiset(open_registry(spark, output_dir).read())
    assert not list(Path(output_dir).glob("*/_versions/*.json"))

    unreachable_sources = run.Sources(Roll(unreachable), unreachable, unreachable)
    published = run.run_export(
        spark, unreachable_sources, cache_dir, output_dir, RUN_DATE
    )
    assert to_multiset(open_registry(spark, output_dir).read()) == registry_rows
    assert [marker.stem for marker in Path(output_dir).glob("*/_versions/*.json")] == [
        "00000000"
    ] * 2
    import_df = read_delimited(spark, published.property_import, IMPORT_SCHEMA, TAB)
    assert_matches_sql(import_df, odd_county, IMPORT_AS_WRITTEN)
    mail_merge_df = read_delimited(spark, published.mail_merge, MAIL_MERGE_SCHEMA)
    assert_matches_sql(mail_merge_df, odd_county, MAIL_MERGE_AS_WRITTEN)

    with pytest.raises(ValueError, match="caches only MAIN CITY"):
        run.load_sources(spark, sources, cache_dir, "KELMARSK")


@pytest.mark.parametrize(
    ("settings", "kept"),
    [
        (ImportSettings(), [2]),
        (ImportSettings(address_key=("property_street", "property_zip")), [2, 3]),
        (ImportSettings(match_null_keys=True), [2, 4]),
        (ImportSettings("KELMARSK", "Kelmarsk"), [5]),
    ],
)
def test_settings_control_address_point_selection(spark, tmp_path, settings, kept):
    county = write_county(
        tmp_path,
        parcel=[
            {"swis": "1", "parcel_id": 1, "print_key": "A"},
            {"swis": "1", "parcel_id": 2},
        ],
        address_feature=[
            feature(1, 1, ST_NAME="ELM", PRINTKEY="no such key"),
            feature(2, 2, ST_NAME="ELM", PRINTKEY="A", ZIPCODE="00101"),
            feature(3, 3, ST_NAME="ELM", PRINTKEY="A", ZIPCODE="00102"),
            feature(4, 4, ST_NAME="OAK"),
            feature(5, 5, ST_NAME="ELM", PRINTKEY="A", MCDNAME="KELMARSK"),
        ],
    )
    assert (
        sorted(row.id for row in read_addresses(spark, county, settings).collect())
        == kept
    )


def test_upsert_updates_inserts_and_deactivates_idempotently(spark, tmp_path):
    def make_records(*rows):
        base_df = table(
            spark, f"{RECORD_ID_COLUMN} long, account_id string, print_key string", rows
        )
        null_columns = ("parcel_id", "owner_last_name", "owner_first_name")
        padded_df = base_df.withColumns(
            dict.fromkeys(null_columns, F.lit(None).cast("string"))
        )
        return padded_df.select(*ACCOUNT_TABLE_SCHEMA.names[:-1])

    target = KeyedTable(spark, str(tmp_path), ACCOUNT_TABLE_SCHEMA, [RECORD_ID_COLUMN])
    target.replace(
        make_records((1, "TRN1", "A"), (2, "TRN2", "B")).withColumn(
            "is_active", F.lit(True)
        )
    )
    for rows_written in (3, 0):
        upsert_import(target, make_records((1, "TRN9", None), (3, "TRN3", "C")))
        assert to_multiset(
            target.read().select(
                RECORD_ID_COLUMN, "account_id", "print_key", "is_active"
            )
        ) == to_multiset(
            [(1, "TRN1", None, True), (2, "TRN2", "B", False), (3, "TRN3", "C", True)]
        )
        assert target.scan(target.folder.current().paths[-1:]).count() == rows_written


def test_account_table_upsert_handles_duplicates_and_nulls(
    spark, untidy_county, tmp_path
):
    for _ in range(2):
        assert to_multiset(
            account_table_upsert(spark, untidy_county, str(tmp_path))
        ) == to_multiset(
            [
                (10, "TRN4", "1", "A", "Lee", None, True),
                (11, "TRN1", "2", "B", None, None, True),
                (12, "TRN2", None, None, "Poe", None, False),
            ]
        )


@pytest.mark.parametrize(
    ("job", "unused"),
    [
        (
            account_table_upsert,
            {"account_nbr", "mail_st_rt", "mail_city", "own_unit_name"},
        ),
        (county_wide_import, {"owner_initial_name", "own_unit_name", "own_unit_nbr"}),
    ],
)
def test_unused_columns_are_pruned(spark, untidy_county, job, unused):
    with recorded_plans(spark) as plans:
        job(spark, untidy_county)
    scans = "".join(re.findall(r"FileScan parquet \[.*?\]", "".join(plans)))
    scanned_columns = set(re.findall(r"(\w+)#", scans))
    assert "owner_type" in scanned_columns
    assert not scanned_columns & unused


def test_long_letter_is_paginated(spark):
    letters = [*(("Lee", street) for street in ("d", "", "b", "c", "a")), ("Roe", "z")]
    sheets_df = bundle_streets(
        table(spark, "owner_mailing_address string, property_street string", letters),
        per_sheet=2,
    )
    assert to_multiset(sheets_df) == to_multiset(
        [("Lee", 1, "\na", 2, 5), ("Lee", 2, "b\nc", 2, 5), ("Lee", 3, "d", 1, 5)]
        + [("Roe", 1, "z", 1, 1)]
    )


def test_refresh_export_infers_columns_from_schemas(spark):
    old_df = table(
        spark,
        "row_seq int, parcel_id string, ward string, note string",
        [(1, "1", "old ward", "kept"), (2, "2", "old ward", "kept too")],
    )
    new_df = table(
        spark,
        "row_seq int, parcel_id_old long, parcel_id_new long, ward string",
        [(1, 1, 11, "new ward"), (2, 3, 33, "only new")],
    )
    matched_row = ("1", "kept", 1, 11, "new ward")
    assert to_multiset(refresh_export(old_df, new_df)) == to_multiset(
        [matched_row, ("2", "kept too", None, None, None)]
    )
    assert to_multiset(
        refresh_export(old_df, new_df, matched_only=True)
    ) == to_multiset([matched_row])
