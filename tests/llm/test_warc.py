"""Tests for writing, normalising and reading WARC archives."""

import base64
import gzip
import hashlib
from pathlib import Path

import pytest

from lotline.llm.warc import (
    normalise_archives,
    read_index,
    read_records,
    write_archives,
)
from lotline.operators import lookups
from tests.llm.texts import prose, with_conflicting_columns
from tests.support import to_multiset, table

PAGES_SCHEMA = "page_id long, url string, html string"

# Synthetic records that mimic the output of a third-party crawler.
EXTERNAL_WARC_RECORDS = [
    b"WARC/1.0\r\nWARC-Type: warcinfo\r\ncontent-length: 4\r\n\r\ninfo\r\n\r\n",
    b"WARC/1.0\r\nWARC-Type: resource\r\nContent-Length: 12\r\n\r\nWARC/1.0\r\n\r\n\r\n\r\n",
    b"WARC/1.0\r\nWARC-Type: metadata\r\nContent-Length: 0\r\n\r\n\r\n\r\n",
]


def round_trip(pages_df, base_dir, **options):
    normalise_archives(
        write_archives(pages_df, f"{base_dir}/whole", **options), f"{base_dir}/seekable"
    )
    return read_records(
        read_index(pages_df.sparkSession, f"{base_dir}/seekable"), range_bytes=300_000
    )


@pytest.mark.parametrize(
    "min_bytes, broadcast_bytes, revisits",
    [(0, 1 << 20, {-1: 3, 2: 3, None: 3, 4: 5}), (1, 0, {-1: 3, 2: 3, None: 3})],
)
def test_round_trip_stores_duplicates_as_revisit_records(
    spark, tmp_path, monkeypatch, min_bytes, broadcast_bytes, revisits
):
    monkeypatch.setattr(lookups, "BROADCAST_BYTES", broadcast_bytes)
    rows = [
        *(
            (page_id, f"http://example.org/{page_id}", "<p>é</p>")
            for page_id in (-1, 2, 3, None)
        ),
        (4, None, None),
        (5, "http://example.org/a b\r\nWARC-Type: x", ""),
        *[(6, "http://example.org/6", EXTERNAL_WARC_RECORDS[0].decode())] * 2,
        (7, "http://example.org/7", prose(1, 400_000)),
    ]
    pages_df = with_conflicting_columns(table(spark, PAGES_SCHEMA, rows))
    records = round_trip(pages_df, tmp_path, min_revisit_bytes=min_bytes).collect()

    def build_expected_record(page_id, payload):
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        if page_id in revisits:
            return "revisit", page_id, revisits[page_id], None, len(payload), digest
        return "response", page_id, None, payload, len(payload), digest

    assert to_multiset((row.record_type, *row[5:]) for row in records) == to_multiset(
        build_expected_record(page_id, (html or "").encode())
        for page_id, _, html in rows
    )
    urls = {row.page_id: row.url for row in records}
    assert (urls[4], urls[5]) == (
        "about:blank",
        "http://example.org/a%20b%0D%0AWARC-Type:%20x",
    )


def test_normalise_writes_each_record_unchanged_as_one_gzip_member(spark, tmp_path):
    warc_bytes = b"".join(EXTERNAL_WARC_RECORDS)
    # The last four archives are intentionally corrupt.
    archives = {
        "monolithic": (gzip.compress(warc_bytes), 3, False),
        "uneven": (
            gzip.compress(warc_bytes[:70]) + gzip.compress(warc_bytes[70:]),
            3,
            False,
        ),
        "empty": (gzip.compress(b""), 0, False),
        "short": (
            gzip.compress(EXTERNAL_WARC_RECORDS[0] + EXTERNAL_WARC_RECORDS[1][:-8]),
            1,
            True,
        ),
        "stray": (
            gzip.compress(
                EXTERNAL_WARC_RECORDS[0] + b"noise\r\n" + EXTERNAL_WARC_RECORDS[1]
            ),
            1,
            True,
        ),
        "cut": (gzip.compress(warc_bytes)[:-8], 3, True),
        "plain": (warc_bytes, 0, True),
    }
    cases_by_path = {
        str(tmp_path / name / "crawl.warc.gz"): case for name, case in archives.items()
    }
    for path, (content, _, _) in cases_by_path.items():
        Path(path).parent.mkdir()
        Path(path).write_bytes(content)
    paths_df = table(
        spark,
        "path string",
        [(path,) for path in [*cases_by_path, *cases_by_path, None]],
    )
    reports = normalise_archives(paths_df, f"{tmp_path}/out").collect()
    index_df = read_index(spark, f"{tmp_path}/out")
    entries = sorted(index_df.collect())

    assert sorted(report.source for report in reports) == sorted(cases_by_path)
    for report in reports:
        _, record_count, is_corrupt = cases_by_path[report.source]
        content = Path(report.path.removeprefix("file:")).read_bytes()
        archive_entries = [entry for entry in entries if entry.archive == report.path]
        members = [
            content[entry.offset : entry.offset + entry.length]
            for entry in archive_entries
        ]
        assert [gzip.decompress(member) for member in members] == EXTERNAL_WARC_RECORDS[
            :record_count
        ]
        assert b"".join(members) == content
        assert (report.records, report.error is not None) == (record_count, is_corrupt)

    resources_df = read_records(index_df.filter("record_type = 'resource'"))
    assert [row.payload for row in resources_df.collect()] == [b"WARC/1.0\r\n\r\n"] * 3
    assert read_records(index_df, range_bytes=300).rdd.getNumPartitions() > 2


def test_empty_input_returns_no_records(spark, tmp_path):
    assert round_trip(table(spark, PAGES_SCHEMA, []), tmp_path).collect() == []
