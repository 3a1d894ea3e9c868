"""Count the distinct pages containing each token n-gram across all shards of a host.

Most n-grams occur once, and their hashes would be larger than the text. Shards therefore first
exchange only each hash's leading bits (its slot). An n-gram with an unshared slot occurs in no other
shard; the rest are counted by full hash. Slots reduce shuffle volume without affecting the counts.
"""

import zlib
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from operator import itemgetter

import numpy as np
from pyspark.sql import DataFrame

from lotline.llm.batches import map_groups, sizes_to_offsets

SHARD_KEYS = ("host", "shard", "part")
WHOLE_PAGE_LAYOUT = 1 << 32

_BUCKET_KEYS = ("host", "bucket")
_MESSAGE_SCHEMA = (
    "host string, shard long, part long, bucket long, first_run long, packed binary"
)
_get_shard_key = itemgetter(*SHARD_KEYS)
_get_message_key = itemgetter(*SHARD_KEYS, "bucket", "first_run")

# At roughly 7 bytes of HTML per word, about 1 in 30 n-grams has a random slot collision.
_SLOTS_PER_BYTE = 4


@dataclass(frozen=True)
class ShardNgrams:
    """The token n-grams in one shard.

    Attributes:
        hashes: The distinct n-gram hashes, in ascending order.
        ids: The index into `hashes` of each occurrence.
        contents: The page number of each occurrence. Duplicate pages share a number.
        layouts: The layout where each occurrence starts: a 32-bit value or `WHOLE_PAGE_LAYOUT`.
    """

    hashes: np.ndarray
    ids: np.ndarray
    contents: np.ndarray
    layouts: np.ndarray

    def pages(self, totals: Sequence[dict]) -> tuple[np.ndarray, np.ndarray]:
        """Return the host-wide and per-layout page counts for each n-gram occurrence.

        The host-wide count stays 0 for n-grams missing from `totals`, which occur in no other shard.
        """
        host_totals = np.zeros(len(self.hashes), np.int64)
        layout_overrides = []
        for message in totals:
            id_deltas, layouts, counts, layout_counts = _unpack_columns(message, 4)
            ids = message["first_run"] + np.cumsum(id_deltas)
            host_totals[ids] = counts
            layout_overrides.append(
                (_encode_ngram_layout_keys(ids, layouts), layout_counts)
            )

        selected = np.flatnonzero(
            ((host_totals > 0) | (np.bincount(self.ids) > 1))[self.ids]
        )
        pair_keys = _encode_ngram_layout_keys(
            self.ids[selected], self.layouts[selected]
        )
        unique_keys, first_indices, pair_ids = np.unique(
            pair_keys, return_index=True, return_inverse=True
        )
        counts = _sum_distinct_sources(pair_ids, self.contents[selected])[first_indices]
        for override_keys, layout_counts in layout_overrides:
            counts[np.searchsorted(unique_keys, override_keys)] = layout_counts
        layout_totals = np.ones(len(self.ids), np.int64)
        layout_totals[selected] = counts[pair_ids]
        return host_totals[self.ids], layout_totals


def compute_host_totals(
    shards: DataFrame, runs_of: Callable[[list[dict]], ShardNgrams]
) -> DataFrame:
    """Compute the totals that `ShardNgrams.pages` reads, keyed by `SHARD_KEYS`.

    `runs_of` extracts the n-grams from a shard's rows. Duplicate pages must have the same `shard`,
    and a shard may have multiple `part`s only if it consists of copies of a single page. Each row
    also carries its host's HTML size (`host_bytes`) and the number of `buckets` used to count its
    n-grams, which is null if the entire host is in one part.
    """
    slots = map_groups(
        [shards], SHARD_KEYS, partial(_emit_slots, runs_of), _MESSAGE_SCHEMA
    )
    shared_slots = map_groups(
        [slots], _BUCKET_KEYS, _flag_shared_slots, _MESSAGE_SCHEMA
    )
    counts = map_groups(
        [shards, shared_slots],
        SHARD_KEYS,
        partial(_emit_counts, runs_of),
        _MESSAGE_SCHEMA,
    )
    return map_groups([counts], _BUCKET_KEYS, _sum_counts, _MESSAGE_SCHEMA)


def _emit_slots(runs_of: Callable, rows: list[dict]) -> Iterator[tuple]:
    if rows[0]["buckets"] is None:
        return
    slots, buckets = _assign_slots(runs_of(rows).hashes, rows[0])
    for start, end in _iter_bucket_spans(buckets):
        slot_deltas = np.diff(slots[start:end], prepend=0)
        yield *_get_shard_key(rows[0]), buckets[start], start, _pack_columns(
            slot_deltas
        )


def _flag_shared_slots(messages: list[dict]) -> Iterator[tuple]:
    slots = [
        np.cumsum(_unpack_columns(message, 1), dtype=np.uint32) for message in messages
    ]
    all_slots = np.concatenate(slots)
    all_slots.sort()
    shared_slots = all_slots[1:][all_slots[1:] == all_slots[:-1]]
    if not len(shared_slots):
        return
    for message, message_slots in zip(messages, slots):
        is_shared = (
            shared_slots.take(np.searchsorted(shared_slots, message_slots), mode="clip")
            == message_slots
        )
        if is_shared.any():
            yield *_get_message_key(message), np.packbits(is_shared).tobytes()


def _emit_counts(
    runs_of: Callable, rows: list[dict], crowded: list[dict]
) -> Iterator[tuple]:
    if not crowded:
        return
    ngrams = runs_of(rows)
    is_shared = np.zeros(len(ngrams.hashes), bool)
    for message in crowded:
        flags = np.unpackbits(np.frombuffer(message["packed"], np.uint8))
        is_shared[message["first_run"] + np.flatnonzero(flags)] = True
    selected = np.flatnonzero(is_shared[ngrams.ids])
    ids = ngrams.ids[selected]
    content_ids = ngrams.contents[selected]
    layouts = ngrams.layouts[selected]
    _, first_indices, pair_ids = np.unique(
        _encode_ngram_layout_keys(ids, layouts), return_index=True, return_inverse=True
    )
    counts = np.array(
        [
            layouts,
            _sum_distinct_sources(ids, content_ids),
            _sum_distinct_sources(pair_ids, content_ids),
        ]
    )
    ids = ids[first_indices]
    counts = counts[:, first_indices]
    _, buckets = _assign_slots(ngrams.hashes[ids], rows[0])
    for start, end in _iter_bucket_spans(buckets):
        hash_deltas = np.diff(ngrams.hashes[ids[start:end]].view(np.int64), prepend=0)
        id_deltas = np.diff(ids[start:end], prepend=ids[start])
        packed = _pack_columns(hash_deltas, id_deltas, *counts[:, start:end])
        yield *_get_shard_key(rows[0]), buckets[start], ids[start], packed


def _sum_counts(messages: list[dict]) -> Iterator[tuple]:
    hash_deltas, id_deltas, *other_columns = zip(
        *(_unpack_columns(message, 5) for message in messages)
    )
    layouts, counts, layout_counts = map(np.concatenate, other_columns)
    sizes = list(map(len, id_deltas))
    ngram_ids = _factorise(np.concatenate(list(map(np.cumsum, hash_deltas))))
    # All parts of a shard hold copies of the same page, so count them as a single source.
    shard_ids = np.repeat(_factorise([message["shard"] for message in messages]), sizes)
    host_totals = _sum_distinct_sources(ngram_ids, shard_ids, counts)
    layout_totals = _sum_distinct_sources(
        _factorise(_encode_ngram_layout_keys(ngram_ids, layouts)),
        shard_ids,
        layout_counts,
    )
    for message, message_deltas, (start, end) in zip(
        messages, id_deltas, pairwise(sizes_to_offsets(sizes))
    ):
        totals = (column[start:end] for column in (layouts, host_totals, layout_totals))
        yield *_get_message_key(message), _pack_columns(message_deltas, *totals)


def _encode_ngram_layout_keys(ngram_ids: np.ndarray, layouts: np.ndarray) -> np.ndarray:
    return ngram_ids * (WHOLE_PAGE_LAYOUT + 1) + layouts


def _sum_distinct_sources(
    keys: np.ndarray, sources: np.ndarray, counts: np.ndarray | None = None
) -> np.ndarray:
    """For each entry, sum `counts` (1 by default) over the distinct sources of its key."""
    _, first_indices = np.unique(
        keys * (sources.max(initial=0) + 1) + sources, return_index=True
    )
    sums = np.bincount(
        keys[first_indices], None if counts is None else counts[first_indices]
    )
    return sums.astype(np.int64)[keys]


def _factorise(values: Sequence[int]) -> np.ndarray:
    return np.unique(values, return_inverse=True)[1]


def _assign_slots(hashes: np.ndarray, host: dict) -> tuple[np.ndarray, np.ndarray]:
    """Return the slot and bucket of each hash. Both are non-decreasing in the hash value."""
    slots_per_bucket = _SLOTS_PER_BYTE * (host["host_bytes"] // host["buckets"] + 1)
    slots = (
        hashes // np.uint64(2**64 // (slots_per_bucket * host["buckets"]) + 1)
    ).astype(np.int64)
    return slots, slots // slots_per_bucket


def _iter_bucket_spans(buckets: np.ndarray) -> Iterator[tuple[int, int]]:
    return pairwise([*np.flatnonzero(np.diff(buckets, prepend=-1)), len(buckets)])


def _pack_columns(*columns: np.ndarray) -> bytes:
    """Compress equal-length columns, split into byte planes so small integers compress well."""
    planes = np.array(columns, "<i8").view(np.uint8).reshape(-1, 8).T
    compressor = zlib.compressobj(strategy=zlib.Z_RLE)
    return compressor.compress(planes.tobytes()) + compressor.flush()


def _unpack_columns(message: dict, n_columns: int) -> np.ndarray:
    planes = np.frombuffer(zlib.decompress(message["packed"]), np.uint8).reshape(8, -1)
    return planes.T.copy().view("<i8").reshape(n_columns, -1)
