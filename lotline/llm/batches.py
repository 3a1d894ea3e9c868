"""NumPy and Arrow helpers for processing whole texts within a task, a few megabytes per batch."""

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from xxhash import xxh3_64_intdigest

from lotline.functions.text import ColumnOrName
from lotline.session import add_package_to_worker_path

BATCH_BYTES = 7 << 20
SLICE_BYTES = 2 << 20
SLICE_ROWS = 1024

# 2**64 divided by the golden ratio: an odd multiplier with well-mixed bits.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_workers(spark: SparkSession) -> None:
    """Make the package importable on workers and cap the Arrow batch size unless already set.

    Spark's default of 10,000 rows per batch is too large for documents, which are held in both the
    JVM and the Python worker along with the data derived from them.
    """
    add_package_to_worker_path(spark)
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)


def apply_text_udf(
    text: ColumnOrName, func: Callable[[pa.Array], Sequence], schema_ddl: str
) -> Column:
    """Apply `func` to a text column as an Arrow UDF, returning a struct matching `schema_ddl`.

    `func` takes a slice of texts and returns one column per field. Nulls are passed as empty
    strings. A text is never split across slices, so memory usage scales with `SLICE_BYTES` or the
    longest text, whichever is larger.
    """
    configure_workers(SparkSession.active())
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)

    def process_batch(texts: pa.Array) -> pa.Array:
        batches = [
            _to_record_batch(func(text_slice), arrow_schema)
            for text_slice in _iter_slices(texts)
        ]
        _release_memory()
        return pa.concat_batches(batches).to_struct_array()

    # Marked nondeterministic only to stop the optimizer duplicating the call in downstream filters.
    return F.arrow_udf(process_batch, schema).asNondeterministic()(
        F.coalesce(text, F.lit(""))
    )


def map_rows(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterable[tuple]], schema_ddl: str
) -> DataFrame:
    """Stream each partition as tuples through `func`, which yields tuples matching `schema_ddl`.

    Arrays are passed as NumPy arrays. Only one slice of input and output is buffered at a time.
    """
    configure_workers(df.sparkSession)
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, buffer_size = [], 0
        for row in func(_iter_tuples(batches)):
            buffer.append(row)
            buffer_size += sum(
                len(value) for value in row if isinstance(value, (str, bytes))
            )
            if buffer_size >= SLICE_BYTES or len(buffer) >= SLICE_ROWS:
                yield _to_record_batch(zip(*buffer), arrow_schema)
                buffer, buffer_size = [], 0
        if buffer:
            yield _to_record_batch(zip(*buffer), arrow_schema)
        _release_memory()

    return df.mapInArrow(process_partition, schema)


def map_groups(
    dfs: Sequence[DataFrame],
    keys: Sequence[str],
    func: Callable[..., Iterable[tuple]],
    schema_ddl: str,
) -> DataFrame:
    """Group one DataFrame, or cogroup two, by `keys` and apply `func` to each group.

    `func` takes one list of dicts per DataFrame and yields tuples matching `schema_ddl`. Each group
    is loaded fully into memory, so `keys` must keep groups small.
    """
    configure_workers(dfs[0].sparkSession)
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)

    def process_groups(*groups: pa.Table) -> pa.Table:
        rows = list(func(*(group.to_pylist() for group in groups)))
        if groups[0].nbytes >= SLICE_BYTES:
            _release_memory()
        batches = [_to_record_batch(zip(*rows), arrow_schema)] if rows else []
        return pa.Table.from_batches(batches, arrow_schema)

    # Use fixed-arity lambdas because Spark decides what to pass from the parameter count.
    first, *others = (df.groupBy(*keys) for df in dfs)
    if others:
        return first.cogroup(*others).applyInArrow(
            lambda left, right: process_groups(left, right), schema
        )
    return first.applyInArrow(lambda group: process_groups(group), schema)


def _release_memory() -> None:
    """Release unused memory so that workers reused across tasks do not retain peak allocations."""
    pa.default_memory_pool().release_unused()
    # NumPy allocates through libc, and only glibc needs an explicit trim.
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)


def _iter_slices(texts: pa.Array) -> Iterator[pa.Array]:
    offsets = sizes_to_offsets(pc.binary_length(texts).to_numpy())
    start = 0
    while start < len(texts):
        byte_limit_stop = (
            np.searchsorted(offsets, offsets[start] + SLICE_BYTES, side="right") - 1
        )
        stop = min(max(byte_limit_stop, start + 1), start + SLICE_ROWS)
        yield texts[start:stop]
        start = stop


def _iter_tuples(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    def convert_column(column: pa.Array) -> Sequence:
        is_array = pa.types.is_list(column.type)
        return column.to_numpy(zero_copy_only=False) if is_array else column.to_pylist()

    for batch in batches:
        for start in range(0, len(batch), SLICE_ROWS):
            yield from zip(*map(convert_column, batch.slice(start, SLICE_ROWS).columns))


def _to_record_batch(columns: Iterable, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        pa.array(column, field.type)
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.record_batch(arrays, schema=schema)


def sizes_to_offsets(sizes: Sequence[int]) -> np.ndarray:
    """Convert consecutive segment sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def to_list_array(values: np.ndarray | pa.Array, sizes: Sequence[int]) -> pa.ListArray:
    """Split `values` into consecutive lists of the given sizes."""
    return pa.ListArray.from_arrays(
        pa.array(sizes_to_offsets(sizes), pa.int32()), values
    )


def to_utf8_bytes(texts: pa.Array) -> np.ndarray:
    """Convert texts to an array of UTF-8 `bytes` objects."""
    return texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)


def hash_bytes(values: Sequence[bytes]) -> np.ndarray:
    """Return a 64-bit hash of each value, deterministic across processes."""
    return np.fromiter(map(xxh3_64_intdigest, values), np.uint64, len(values))


def hash_space_delimited(text: bytes) -> np.ndarray:
    """Return a 64-bit hash of each space-terminated token without building a vocabulary."""
    padded = np.frombuffer(text + bytes(8), np.uint8)
    ends = np.flatnonzero(padded == ord(" ")) + 1
    sizes = np.diff(ends, prepend=0)
    starts = ends - sizes
    uint64_view = np.ndarray(len(text), "<u8", padded, strides=1)

    def mix_block(
        hashes: np.ndarray, offsets: np.ndarray, remaining_bytes: np.ndarray
    ) -> np.ndarray:
        hashes ^= uint64_view[offsets] << (8 * np.maximum(8 - remaining_bytes, 0)).view(
            np.uint64
        )
        for _ in range(3):
            hashes *= _HASH_MULTIPLIER
            hashes ^= hashes >> np.uint64(32)
        return hashes

    hashes = mix_block(sizes.view(np.uint64) * _HASH_MULTIPLIER, starts, sizes)
    multi_block_indices = np.flatnonzero(sizes > 8)
    fallback_indices = np.flatnonzero(sizes > 16)
    hashes[multi_block_indices] = mix_block(
        hashes[multi_block_indices],
        starts[multi_block_indices] + 8,
        sizes[multi_block_indices] - 8,
    )
    spans = zip(starts[fallback_indices].tolist(), ends[fallback_indices].tolist())
    hashes[fallback_indices] = hash_bytes([text[start:end] for start, end in spans])
    return hashes


def window_coverage_mask(starts: np.ndarray, width: int, size: int) -> np.ndarray:
    """Return a mask of length `size` marking positions in windows of `width` at `starts`."""
    mask = np.zeros(size, bool)
    for offset in range(width):
        mask[starts + offset] = True
    return mask


@dataclass(frozen=True)
class Words:
    """Flattened, dictionary-encoded words from a batch of texts, split on ASCII whitespace.

    Attributes:
        vocabulary: The distinct words.
        ids: Index into `vocabulary` for each word.
        owners: Index of the source text for each word.
        counts: Number of words in each text.
    """

    vocabulary: pa.Array
    ids: np.ndarray
    owners: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split texts into words. The texts must be non-null."""
        tokens = pc.ascii_split_whitespace(texts)
        dict_encoded = tokens.flatten().dictionary_encode()
        ids = dict_encoded.indices.to_numpy()
        is_word = (pc.binary_length(dict_encoded.dictionary).to_numpy() > 0)[ids]
        text_indices = np.repeat(
            np.arange(len(texts)), tokens.value_lengths().to_numpy()
        )[is_word]
        counts = np.bincount(text_indices, minlength=len(texts))
        return cls(dict_encoded.dictionary, ids[is_word], text_indices, counts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_bytes(to_utf8_bytes(self.vocabulary))[self.ids]

    def repeated_windows(self, hashes: np.ndarray, width: int) -> np.ndarray:
        """Return the start indices of `width`-word n-grams that repeat within the same text."""
        window_hashes = hash_windows(hashes, width)
        starts = np.flatnonzero(
            self.owners[: len(window_hashes)] == self.owners[width - 1 :]
        )
        keys = window_hashes[starts] * _HASH_MULTIPLIER + self.owners[starts].astype(
            np.uint64
        )
        order = np.argsort(keys)
        duplicate_indices = np.flatnonzero(np.diff(keys[order]) == 0)
        return starts[order[window_coverage_mask(duplicate_indices, 2, len(keys))]]


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return a 64-bit hash of each sliding window of `width` word hashes."""
    num_windows = max(len(hashes) - width + 1, 0)
    window_hashes = np.zeros(num_windows, np.uint64)
    for offset in range(width):
        window_hashes += hashes[offset : offset + num_windows]
        window_hashes *= _HASH_MULTIPLIER
    return window_hashes
