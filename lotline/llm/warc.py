"""Write WARC archives, recompress them for random access, and read records by index.

An archive compressed as a single gzip stream is not splittable: one task must read it from the
start. Normalisation decompresses it once and rewrites each record as a separate gzip member, with
a sidecar index of offsets. Records can then be read individually, and by many tasks in parallel.

Tasks stream files through Arrow file systems, so the folders must be on shared storage. Files are
renamed to their final path only when complete, which makes task retries idempotent.
"""

import gzip
import hashlib
import io
import json
import uuid
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from typing import BinaryIO

from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotline.llm.batches import map_rows
from lotline.llm.warc_format import (
    CorruptArchiveError,
    WarcRecord,
    build_record,
    iter_records,
    payload_digest,
)
from lotline.operators.lookups import lookup_join
from lotline.scratch import spool
from lotline.sources import files

INDEX_SUFFIX = ".index.jsonl"
MANIFEST = "manifest.parquet"

_INDEX_SCHEMA = (
    "archive string, offset long, length long, record_type string, url string"
)
_RECORD_SCHEMA = (
    "archive string, offset long, record_id string, record_type string, url string, page_id long, "
    "refers_to long, payload binary, payload_bytes long, payload_digest string"
)

_GZIP_WINDOW = 16 + zlib.MAX_WBITS
_BUFFER_BYTES = 1 << 16
_MAX_TASKS = 200_000


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    fetched_at: datetime | None = None,
) -> DataFrame:
    """Write one WARC record per row of `pages` (`page_id`, `url`, `html`) to a new folder.

    Each partition becomes one archive, compressed as a single gzip stream. Identical payloads of at
    least `min_revisit_bytes` are deduplicated: the page with the highest id gets a response record
    and the others get revisit records. Returns each archive's `path`, or no rows for empty input.

    The payload is the UTF-8 encoded html, or empty if that is null. A null url is written as
    about:blank. A page with a null id is written without one and is never the target of a revisit.
    Duplicate rows each get a record. Other columns are ignored.
    """
    folder = files.qualify_path(pages.sparkSession, folder)
    payload = F.coalesce("html", F.lit("")).cast("binary")
    payloads = pages.select(
        F.col("page_id").cast("long"),
        "url",
        payload.alias("payload"),
        F.unhex(F.sha2(payload, 256)).alias("digest"),
    )
    duplicate_digests = (
        payloads.filter(F.octet_length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.max("page_id").alias("response"), F.count("*").alias("pages"))
        .filter(F.col("pages") > 1)
    )
    records = lookup_join(payloads, duplicate_digests, ["digest"], "left").select(
        "page_id", "url", "payload", F.nullif("response", "page_id").alias("refers_to")
    )
    date = (fetched_at or datetime.now()).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    return _write_manifest(
        map_rows(records, partial(_write_archive, folder, date), "path string"), folder
    )


def normalise_archives(
    archives: DataFrame, folder: str, compression_level: int = 3
) -> DataFrame:
    """Rewrite each gzipped archive in `path` to a new folder, with one gzip member per record.

    Headers and blocks are preserved byte for byte and in order. Each archive is processed by one
    task, one record at a time. Returns `source`, the new `path`, its `records` and `bytes`, and
    `error`, which is null unless the archive is corrupt. Complete records before the corruption are
    kept. Null paths are skipped and duplicate paths are processed once. Other columns are ignored.
    """
    folder = files.qualify_path(archives.sparkSession, folder)
    paths, path_count = spool(archives.select("path").dropna().distinct())
    manifest = map_rows(
        paths.repartitionByRange(max(path_count, 1), "path"),
        lambda rows: (
            _normalise_archive(source, folder, compression_level) for (source,) in rows
        ),
        "source string, path string, records long, bytes long, error string",
    )
    return _write_manifest(manifest, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder's sidecar indexes: `archive`, `offset`, `length`, `record_type` and `url`."""
    folder = files.qualify_path(spark, folder)
    reader = spark.read.schema(_INDEX_SCHEMA).option("mode", "FAILFAST")
    entries = reader.json(
        folder, pathGlobFilter=f"*{INDEX_SUFFIX}", recursiveFileLookup=True
    )
    return entries.withColumn("archive", F.concat(F.lit(f"{folder}/"), "archive"))


def read_records(index: DataFrame, range_bytes: int = 4 << 20) -> DataFrame:
    """Read the records listed in `index`, the output of `read_index`. Filter it to read a subset.

    Reads are partitioned into ranges of about `range_bytes`. Returns `archive`, `offset`,
    `record_id`, `record_type`, `url`, `page_id`, `refers_to`, `payload`, `payload_bytes` and
    `payload_digest`. A revisit record has a null payload; its size and digest describe the original
    payload and are taken from its headers.
    """
    # The index is much smaller than the data it references, so Spark would use too few tasks.
    num_tasks = 1 + (index.agg(F.sum("length")).first()[0] or 0) // range_bytes
    ranges = index.select("archive", "offset", "length").repartitionByRange(
        min(num_tasks, _MAX_TASKS), "archive", "offset"
    )
    return map_rows(
        ranges.sortWithinPartitions("archive", "offset"), _fetch_records, _RECORD_SCHEMA
    )


def _write_manifest(manifest: DataFrame, folder: str) -> DataFrame:
    """Write the manifest to `folder` and read it back, so the file-writing tasks run only once."""
    manifest.write.parquet(f"{folder}/{MANIFEST}")
    return manifest.sparkSession.read.schema(manifest.schema).parquet(
        f"{folder}/{MANIFEST}"
    )


def _resolve_path(path: str) -> tuple[fs.FileSystem, str]:
    if path.startswith(("/", "file:")):
        return fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))


@contextmanager
def _open_atomic_output(path: str) -> Iterator[BinaryIO]:
    filesystem, resolved_path = _resolve_path(path)
    parent = resolved_path.rpartition("/")[0]
    temp_path = f"{parent}/_pending-{uuid.uuid4().hex}"
    filesystem.create_dir(parent)
    with filesystem.open_output_stream(temp_path, None, _BUFFER_BYTES) as stream:
        yield stream
    filesystem.move(temp_path, resolved_path)


def _write_archive(folder: str, date: str, pages: Iterator[tuple]) -> Iterator[tuple]:
    first_page = next(pages, None)
    if first_page is None:
        return
    path = f"{folder}/pages-{TaskContext.get().partitionId():06d}.warc.gz"
    compressor = zlib.compressobj(zlib.Z_BEST_SPEED, wbits=_GZIP_WINDOW)
    with _open_atomic_output(path) as archive:
        for page in chain([first_page], pages):
            archive.write(compressor.compress(build_record(*page, date)))
        archive.write(compressor.flush())
    yield (path,)


def _normalise_archive(source: str, folder: str, compression_level: int) -> tuple:
    # The hash prefix avoids collisions between archives with the same name in different folders.
    stem = source.rpartition("/")[2].removesuffix(".gz").removesuffix(".warc")
    name = f"{hashlib.sha256(source.encode()).hexdigest()[:16]}-{stem}.warc.gz"
    path = f"{folder}/{name}"
    offset = 0
    record_count = 0
    error = None
    filesystem, resolved_path = _resolve_path(source)
    with (
        filesystem.open_input_stream(resolved_path, None, _BUFFER_BYTES) as compressed,
        _open_atomic_output(path + INDEX_SUFFIX) as index_file,
        _open_atomic_output(path) as archive,
    ):
        try:
            for record in iter_records(gzip.GzipFile(mode="rb", fileobj=compressed)):
                member = zlib.compress(
                    record.to_bytes(), compression_level, _GZIP_WINDOW
                )
                entry = {
                    "archive": name,
                    "offset": offset,
                    "length": len(member),
                    "record_type": record.fields.get("warc-type"),
                    "url": record.fields.get("warc-target-uri"),
                }
                archive.write(member)
                index_file.write(f"{json.dumps(entry)}\n".encode())
                offset, record_count = offset + len(member), record_count + 1
        except (CorruptArchiveError, EOFError, gzip.BadGzipFile, zlib.error) as exc:
            error = str(exc)
    return source, path, record_count, offset, error


def _fetch_records(entries: Iterator[tuple]) -> Iterator[tuple]:
    for path, archive_entries in groupby(entries, itemgetter(0)):
        filesystem, resolved_path = _resolve_path(path)
        with io.BufferedReader(
            filesystem.open_input_file(resolved_path), 16 * _BUFFER_BYTES
        ) as archive:
            for _, offset, length in archive_entries:
                archive.seek(offset)
                decompressed = zlib.decompress(archive.read(length), _GZIP_WINDOW)
                (record,) = iter_records(io.BytesIO(decompressed))
                yield path, offset, *_described(record)


def _described(record: WarcRecord) -> tuple:
    def parse_int(text: str | None) -> int | None:
        return int(text) if text and text.removeprefix("-").isdecimal() else None

    get_field = record.fields.get
    http_fields, payload = record.http_parts()
    if get_field("warc-type") == "revisit":
        declared_digest = get_field("warc-payload-digest", "").removeprefix("sha1:")
        content = (
            None,
            parse_int(http_fields.get("content-length")),
            declared_digest or None,
        )
    else:
        content = payload, len(payload), payload_digest(payload)
    page_ids = parse_int(get_field("x-page-id")), parse_int(
        get_field("x-refers-to-page-id")
    )
    return (
        get_field("warc-record-id"),
        get_field("warc-type"),
        get_field("warc-target-uri"),
        *page_ids,
        *content,
    )
