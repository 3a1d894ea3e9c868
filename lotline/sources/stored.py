"""Versioned Parquet tables that persist between job runs."""

from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from lotline.operators.dedup import keep_latest
from lotline.operators.joins import anti_join
from lotline.operators.tables import union_all
from lotline.schemas import INT
from lotline.sources import files
from lotline.sources.versions import Version, VersionedFolder

MAX_PARTS = 32

# Target bucket size and maximum number of buckets per part, for tables with lookup keys.
BUCKET_BYTES = 32 << 20
MAX_BUCKETS = 1 << 14

_BUCKET_COLUMN = "key_bucket"
_BUCKET_COUNT_MARKER = "-buckets-"


class StoredTable:
    """A versioned table with an explicit schema and atomic updates.

    A version consists of parts, each written by one Spark job. Once there are more than
    `max_parts`, the small recent parts are compacted into one. With `lookup_keys`, large parts are
    hash-partitioned on those columns, so that `read_near` can prune most buckets.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType,
        max_parts: int = MAX_PARTS,
        lookup_keys: Sequence[str] = (),
    ):
        self.spark = spark
        self.folder = VersionedFolder(spark, root)
        self.schema = schema
        self.max_parts = max_parts
        self.lookup_keys = list(lookup_keys)

    def exists(self) -> bool:
        """Return whether a complete version has been published."""
        return self.folder.latest() is not None

    def read(self, version: Version | None = None) -> DataFrame:
        """Read the table at `version`, which defaults to the latest."""
        return self._combined((version or self.folder.current()).paths)

    def read_near(
        self, keys_df: DataFrame, version: Version | None = None
    ) -> DataFrame:
        """Read the buckets that contain the `lookup_keys` values in `keys_df`.

        Join the result to `keys_df`: rows for other keys are incomplete and may be stale.
        """
        parts = (version or self.folder.current()).paths
        max_bucket_count = max(map(_bucket_count, parts), default=1)
        if max_bucket_count == 1:
            return self._combined(parts)
        bucket_rows = (
            keys_df.select(self._bucket(max_bucket_count)).distinct().collect()
        )
        return self._combined(parts, [bucket for (bucket,) in bucket_rows])

    def replace(
        self,
        rows: DataFrame,
        validate: Callable[[DataFrame], None] | None = None,
        **notes: Any,
    ) -> None:
        """Replace the table contents with `rows`, unless `validate` raises on the written data."""
        parent_version = self.folder.latest()
        part = self.write_part(rows)
        if validate is not None:
            validate(self.scan([part]))
        self.publish([part], parent_version, **notes)

    def write_part(self, rows: DataFrame) -> str:
        """Write `rows` as an unpublished part and return its path."""
        path = self.folder.draft()
        rows.select(*self.schema.names).to(self.schema).write.parquet(path)
        target_count = (
            files.total_bytes(self.spark, path) // BUCKET_BYTES
            if self.lookup_keys
            else 0
        )
        if target_count < 2:
            return path
        # With power-of-two counts, a key's bucket in the largest part determines it in all others.
        count = min(1 << (target_count.bit_length() - 1), MAX_BUCKETS)
        bucketed_df = self.scan([path]).withColumn(_BUCKET_COLUMN, self._bucket(count))
        path = f"{path}{_BUCKET_COUNT_MARKER}{count}"
        bucketed_df.hint("rebalance", _BUCKET_COLUMN).write.partitionBy(
            _BUCKET_COLUMN
        ).parquet(path)
        return path

    def publish(
        self, parts: Sequence[str], parent_version: Version | None, **notes: Any
    ) -> None:
        """Publish `parts` (oldest first) as the version after `parent_version`, compacting if needed."""
        if len(parts) > self.max_parts:
            # Compact from the first part that is no larger than all later parts combined. If there
            # is none, compact the last two.
            sizes = [files.total_bytes(self.spark, part) for part in parts]
            candidates = (
                i for i, size in enumerate(sizes[:-1]) if size <= sum(sizes[i + 1 :])
            )
            start = next(candidates, len(parts) - 2)
            parts = [*parts[:start], self.write_part(self._combined(parts[start:]))]
        self.folder.publish(parts, parent_version, **notes)

    def scan(
        self, parts: Sequence[str], buckets: Sequence[int] | None = None
    ) -> DataFrame:
        """Read the raw rows of `parts`, pruning bucketed parts to `buckets` if given."""
        unbucketed_parts = [part for part in parts if _bucket_count(part) == 1]
        scans = [self.spark.read.schema(self.schema).parquet(*unbucketed_parts)]
        bucketed_schema = StructType([*self.schema, StructField(_BUCKET_COLUMN, INT)])
        for part in (part for part in parts if part not in unbucketed_parts):
            df, count = self.spark.read.schema(bucketed_schema).parquet(
                part
            ), _bucket_count(part)
            if buckets is not None:
                df = df.filter(
                    F.col(_BUCKET_COLUMN).isin({bucket % count for bucket in buckets})
                )
            scans.append(df.drop(_BUCKET_COLUMN))
        return union_all(scans)

    def _combined(
        self, parts: Sequence[str], buckets: Sequence[int] | None = None
    ) -> DataFrame:
        return self.scan(parts, buckets)

    def _bucket(self, count: int) -> Column:
        keys = (
            F.col(name).cast(self.schema[name].dataType) for name in self.lookup_keys
        )
        return F.pmod(F.xxhash64(*keys), F.lit(count)).cast(INT)


def _bucket_count(part: str) -> int:
    return int(part.rpartition("/")[2].partition(_BUCKET_COUNT_MARKER)[2] or 1)


class KeyedTable(StoredTable):
    """A stored table that supports upserts by key using merge-on-read.

    An upsert writes only the changed rows, which override older rows at read time. A key may have
    several rows, which are replaced together. Keys must not be null. With `read_by_key`, they are
    also used as the lookup keys.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType,
        keys: Sequence[str],
        max_parts: int = MAX_PARTS,
        read_by_key: bool = False,
    ):
        super().__init__(spark, root, schema, max_parts, keys if read_by_key else ())
        self.keys = list(keys)

    def upsert(self, rows: DataFrame, **notes: Any) -> None:
        """Publish a version that adds `rows`, replacing any existing rows with the same keys."""
        parent_version = self.folder.latest()
        existing_parts = parent_version.paths if parent_version else []
        self.publish([*existing_parts, self.write_part(rows)], parent_version, **notes)

    def _combined(
        self, parts: Sequence[str], buckets: Sequence[int] | None = None
    ) -> DataFrame:
        # The base part is usually by far the largest, so it is only anti-joined and never ranked.
        base_df, *deltas = (self.scan([part], buckets) for part in parts)
        if not deltas:
            return base_df
        changes_df = union_all(
            df.withColumn("_part", F.lit(i)) for i, df in enumerate(deltas)
        )
        latest_df = (
            changes_df
            if len(deltas) == 1
            else keep_latest(changes_df, self.keys, "_part")
        )
        unchanged_df = anti_join(
            base_df, changes_df.select(*self.keys).distinct(), self.keys
        )
        return latest_df.drop("_part").unionByName(unchanged_df)


def publish_table(rows: DataFrame, root: str) -> DataFrame:
    """Publish `rows` as the table at `root` and return a DataFrame over the written files."""
    spark = rows.sparkSession
    path = VersionedFolder(spark, root).replace(rows.write.parquet)
    return spark.read.schema(rows.schema).parquet(path)
