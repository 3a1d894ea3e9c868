"""Tests that table writes are atomic and upserts replace only rows with matching keys."""

import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from lotline.schemas import INT, TEXT, struct
from lotline.sources import stored as storage
from lotline.sources.stored import KeyedTable, StoredTable
from lotline.sources.versions import VersionedFolder
from tests.support import to_multiset, get_physical_plan, table

SCHEMA = struct(key=INT, value=TEXT)


def make_key_value_df(spark, *rows):
    return table(spark, "key int, value string", rows)


def test_latest_returns_most_recent_version(spark, tmp_path):
    folder = VersionedFolder(spark, str(tmp_path))
    assert folder.latest() is None
    for step in range(10):
        version = folder.publish([folder.draft()], folder.latest(), step=step)
        assert folder.latest() == version
        assert (version.number, version.notes) == (step, {"step": step})


def test_second_writer_fails_on_version_conflict(spark, tmp_path):
    folder = VersionedFolder(spark, str(tmp_path))
    base_version = folder.publish([], None)
    folder.publish([], base_version, writer="first")
    with pytest.raises(FileExistsError):
        folder.publish([], base_version, writer="second")
    assert folder.latest().notes == {"writer": "first"}


def test_failed_write_preserves_previous_version(spark, tmp_path):
    stored_table = StoredTable(spark, str(tmp_path), SCHEMA)
    with pytest.raises(FileNotFoundError):
        stored_table.read()
    stored_table.replace(make_key_value_df(spark, (1, "a")))
    failing_df = spark.range(1).select(
        F.lit(2).alias("key"), F.raise_error("lost").alias("value")
    )
    with pytest.raises(Exception, match="lost"):
        stored_table.replace(failing_df)
    assert stored_table.read().collect() == [(1, "a")]


def test_replace_keeps_existing_files_and_reports_unused_paths(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("not ours")
    stored_table = StoredTable(spark, str(tmp_path), SCHEMA)
    stored_table.replace(make_key_value_df(spark, (1, "a")))
    previous_version = stored_table.folder.current()
    stored_table.replace(make_key_value_df(spark, (2, "b")))

    assert stored_table.read().collect() == [(2, "b")]
    assert stored_table.read(previous_version).collect() == [(1, "a")]
    assert stored_table.folder.unused_paths() == previous_version.paths
    assert (tmp_path / "notes.txt").exists()


def test_upserts_and_compaction_match_reference_dict(spark, tmp_path):
    rng = random.Random(8)
    keyed_table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], max_parts=3)
    expected = {}
    for step in range(6):
        keys = rng.sample(range(12), 0 if step == 4 else 5)
        updates = {key: [(key, f"step {step}")] * rng.randint(1, 3) for key in keys}
        keyed_table.upsert(
            make_key_value_df(
                spark, *(row for rows in updates.values() for row in rows)
            )
        )
        expected |= updates
        assert to_multiset(keyed_table.read()) == to_multiset(
            row for rows in expected.values() for row in rows
        )
        assert len(keyed_table.folder.current().paths) <= 3


def test_upsert_does_not_rewrite_base_files(spark, tmp_path):
    keyed_table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    keyed_table.replace(make_key_value_df(spark, (1, "a"), (2, "b")))
    [base_path] = keyed_table.folder.current().paths
    mtimes_before = {
        file: file.stat().st_mtime_ns for file in Path(base_path).iterdir()
    }
    keyed_table.upsert(make_key_value_df(spark, (2, "c")))

    assert {
        file: file.stat().st_mtime_ns for file in Path(base_path).iterdir()
    } == mtimes_before
    assert keyed_table.scan(keyed_table.folder.current().paths[1:]).collect() == [
        (2, "c")
    ]


def test_scan_count_grows_linearly_with_part_count(spark, tmp_path):
    keyed_table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    for step in range(8):
        keyed_table.upsert(make_key_value_df(spark, (step, "a")))
    assert get_physical_plan(keyed_table.read()).count("FileScan") <= 3 * 8


def make_sequential_df(spark, num_rows, value):
    key_col = F.col("id").cast("int").alias("key")
    return spark.range(num_rows, numPartitions=2).select(
        key_col, F.lit(value).alias("value")
    )


def test_compacts_small_parts_without_rewriting_base(spark, tmp_path):
    keyed_table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], max_parts=3)
    keyed_table.replace(make_sequential_df(spark, 5_000, "old"))
    [base_path] = keyed_table.folder.current().paths
    for step in range(4):
        keyed_table.upsert(
            make_key_value_df(spark, (0, f"step {step}"), (step + 1, "new"))
        )
        assert keyed_table.folder.current().paths[0] == base_path
    updated_rows = [(0, "step 3"), *((key, "new") for key in range(1, 5))]
    assert to_multiset(keyed_table.read()) == to_multiset(
        [*updated_rows, *((key, "old") for key in range(5, 5_000))]
    )


def test_key_lookup_prunes_unrelated_buckets(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(storage, "BUCKET_BYTES", 2_000)
    keyed_table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], read_by_key=True)
    keyed_table.replace(make_sequential_df(spark, 10_000, "old"))
    keyed_table.upsert(make_sequential_df(spark, 2_000, "newer"))
    keyed_table.upsert(make_key_value_df(spark, (1, "newest")))
    assert keyed_table.read().count() == 10_000

    lookup_keys_df = table(spark, "key long", [(1,), (2,), (9_000,)])
    base_path = Path(keyed_table.folder.current().paths[0])
    matching_buckets_df = (
        spark.read.parquet(str(base_path))
        .join(lookup_keys_df, "key")
        .select("key_bucket")
    )
    other_buckets = set(base_path.glob("key_bucket=*")) - {
        base_path / f"key_bucket={n}" for (n,) in to_multiset(matching_buckets_df)
    }
    assert len(other_buckets) >= 13
    for file in (file for bucket in other_buckets for file in bucket.glob("*.parquet")):
        file.write_text("damaged on purpose, so that reading it would fail")
    result_df = keyed_table.read_near(lookup_keys_df).join(lookup_keys_df, "key")
    assert to_multiset(result_df) == to_multiset(
        [(1, "newest"), (2, "newer"), (9_000, "old")]
    )
