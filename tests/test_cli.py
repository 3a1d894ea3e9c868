"""End-to-end tests for the CLI."""

import json
from pathlib import Path

import pytest

from lotline.cli import main
from lotline.plans.catalog import JOBS
from lotline.plans.roll.sql import NAMED_QUERY_RUN
from lotline.sources.delimited import read_export_file
from tests.counties import feature, write_rows
from tests.support import assert_matches_sql, table


@pytest.fixture
def lotline(spark, capsys):
    def run_cli(*args, **options):
        flags = (
            f"--{name.replace('_', '-')}={value}" for name, value in options.items()
        )
        main([*args, *flags])
        return capsys.readouterr().out.splitlines()

    return run_cli


def test_export_uses_city_of_selected_municipality(
    spark, lotline, odd_county, tmp_path
):
    options = {"input": odd_county, "cache": tmp_path / "cache", "output": tmp_path}
    import_path, _ = lotline("export", **options, municipality="ST. ONDREL")
    cities = {
        row.property_city for row in read_export_file(spark, import_path).collect()
    }
    assert cities == {"St. Ondrel"}


def test_handover_delivers_each_account_once(spark, lotline, odd_county, tmp_path):
    options = {"input": odd_county, "output": tmp_path, "run_date": "2024-07-01"}
    output_lines = lotline("hand-over", **options, header="account_id=no")
    counts = dict(line.split(": ") for line in output_lines)
    for name, sep in {"property_import_7-1-2024": "\t", "mail_merge": ","}.items():
        [path] = lotline("paths", f"{tmp_path}/{name}")
        delivered_rows = read_export_file(spark, path, sep).collect()
        account_numbers = {int(row.no.replace("TRN", "")) for row in delivered_rows}
        assert len(delivered_rows) == len(account_numbers) == int(counts["delivered"])
    held_back_counts_df = (
        spark.read.parquet(*lotline("paths", f"{tmp_path}/held_back"))
        .groupBy("verdict")
        .count()
    )
    del counts["delivered"]
    assert (
        counts
        and {verdict: str(count) for verdict, count in held_back_counts_df.collect()}
        == counts
    )


def test_land_creates_input_directory_from_saved_pages(
    spark, lotline, empty_county, tmp_path
):
    page_path = tmp_path / "pages" / "all" / "pages" / "page_offset=0" / "page.json"
    page_path.parent.mkdir(parents=True)
    page_path.write_text('{"features": [{"id": 7, "properties": {"AREA":1.50}}]}')
    (tmp_path / "pages" / "all" / "count.json").write_text('{"count": 1}')
    [landing_dir] = lotline(
        "land", input=empty_county, feed_pages=tmp_path / "pages", output=tmp_path
    )
    landed_df = spark.read.parquet(f"{landing_dir}/address_feature.parquet")
    assert landed_df.collect() == [(1, 7, None, '{"AREA":1.50}')]


def test_reloads_only_current_year_after_initial_load(lotline, odd_county, tmp_path):
    assert lotline("reload-year", input=odd_county, cache=tmp_path) == [
        "2020 2022 2023 2024"
    ]
    assert lotline("reload-year", input=odd_county, cache=tmp_path) == ["2024"]


def test_refresh_export_merges_old_and_new_files(lotline, tmp_path, caplog):
    old_path = tmp_path / "old.tsv"
    new_path = tmp_path / "new.tsv"
    old_path.write_text("\tparcel_id\towner\tnote\n0\t1\tLee\t007\n1\t1\tLater\tx\n")
    new_path.write_text("\tparcel_id_old\tparcel_id_new\towner\n0\t1\t11\tRoe\n")
    [path] = lotline("refresh-export", old=old_path, new=new_path, output=tmp_path)
    contents = "".join(file.read_text() for file in Path(path).glob("*.tsv"))
    assert (
        contents
        == "parcel_id\tnote\tparcel_id_old\tparcel_id_new\towner\n1\t007\t1\t11\tRoe\n"
    )
    assert "1 rows and 5 columns" in caplog.text


def test_lists_every_job_with_description(lotline):
    descriptions = dict(
        line.strip().split(": ", 1) for line in lotline("list") if line.startswith(" ")
    )
    assert set(descriptions) == set(JOBS)


def test_job_applies_options_and_rejects_unknown_ones(
    spark, lotline, odd_county, tmp_path
):
    options = {"input": odd_county, "output": tmp_path}
    [path] = lotline("job", "top_owner_portfolios", **options, set="count=1")
    assert {row.owner_rank for row in spark.read.parquet(path).collect()} == {1}
    with pytest.raises(SystemExit, match="no option"):
        lotline("job", "top_owner_portfolios", **options, set="colour=red")


def test_saved_query_accepts_parameters(spark, lotline, odd_county, tmp_path):
    [path] = lotline(
        "sql", "roll_years", input=odd_county, output=tmp_path, set="active=I"
    )
    assert_matches_sql(
        spark.read.parquet(path), odd_county, NAMED_QUERY_RUN.replace("'A'", "'I'")
    )


def test_stream_processes_backlog_in_micro_batches(spark, lotline, tmp_path):
    arrivals_dir = tmp_path / "arrivals"
    arrivals_dir.mkdir()
    for feed_seq in (1, 2):
        write_rows(
            arrivals_dir / f"{feed_seq}.parquet",
            "address_feature",
            [feature(feed_seq, 5)],
        )
    options = {"arrivals": arrivals_dir, "output": tmp_path}
    [path] = lotline(
        "stream", "latest-points", "--publish", **options, files_per_batch=1
    )
    assert spark.read.parquet(path).select(
        "id", "feed_seq", "deliveries"
    ).collect() == [(5, 2, 2)]
    assert len(lotline("paths", f"{tmp_path}/latest_points")) == 2
    assert lotline("paths", f"{tmp_path}/latest_points", "--unused") == []


def test_unknown_saved_query_exits_with_error_message(lotline, odd_county, tmp_path):
    with pytest.raises(SystemExit, match="no query 'missing'"):
        lotline("sql", "missing", input=odd_county, output=tmp_path)
