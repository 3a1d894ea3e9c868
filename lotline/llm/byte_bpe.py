"""Byte-level BPE encoding and decoding with a given ranked vocabulary.

Text is split into pre-tokens, and each distinct pre-token is encoded in one of two ways. Those in
the vocabulary are resolved by a minimal perfect hash. The rest are merged from single bytes, lowest
rank first, using a heap over a linked list, so even very long pre-tokens take O(n log n) time.
"""

import base64
from collections.abc import Mapping
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotline.llm.batches import (
    to_utf8_bytes,
    to_list_array,
    sizes_to_offsets,
    apply_text_udf,
    configure_workers,
)
from lotline.llm.perfect_hash import PerfectHash
from lotline.sources import files

# Pre-tokenization pattern used by the public 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Limits for the per-worker cache that maps recent pre-tokens to their token ids.
_CACHE_MAX_ENTRIES = 300_000
_CACHE_MAX_KEY_BYTES = 32


class Vocabulary:
    """A BPE vocabulary and its pre-tokenization pattern. Each token's rank is also its id."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([value]) not in ranks for value in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self._pattern = regex.compile(pattern)
        if self._pattern.groups:
            raise ValueError("the split pattern must not have capturing groups")
        self._whole = PerfectHash(list(ranks))
        self._ranks = np.array(list(ranks.values()), np.int32)
        self._byte_ranks = [ranks[bytes([value])] for value in range(256)]
        self._pair_ranks = {
            (ranks[token[:split]], ranks[token[split:]]): rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            map(tokens_by_rank.get, range(max(tokens_by_rank) + 1)), pa.binary()
        )
        self._recent_pieces = pa.array([], pa.string())
        self._recent_ids = pa.array([], pa.list_(pa.int32()))

    @classmethod
    def read(
        cls, spark: SparkSession, path: str, pattern: str = SPLIT_PATTERN
    ) -> "Vocabulary":
        """Load a `.tiktoken` file with one base64-encoded token and its rank per line."""
        return _parse_vocabulary(files.read_text(spark, path), pattern)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as token ids. Special token strings are treated as ordinary text."""
        pretokens = [
            pa.array(self._pattern.findall(text), pa.string())
            for text in texts.to_pylist()
        ]
        counts = [len(matches) for matches in pretokens]
        dict_encoded = (
            pa.chunked_array(pretokens, pa.string())
            .combine_chunks()
            .dictionary_encode()
        )
        token_ids = self._encode_pieces(dict_encoded.dictionary).take(
            dict_encoded.indices
        )
        return pa.ListArray.from_arrays(
            token_ids.offsets.take(sizes_to_offsets(counts)), token_ids.values
        )

    def decode(self, token_ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to bytes; null if the list is null or contains an invalid id."""
        ids = token_ids.flatten().fill_null(-1).to_numpy()
        tokens = self._tokens.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self._tokens)))
        )
        sizes = token_ids.value_lengths().fill_null(0).to_numpy()
        return pc.if_else(
            token_ids.is_valid(),
            pc.binary_join(to_list_array(tokens, sizes), b""),
            None,
        )

    def _encode_pieces(self, pretokens: pa.Array) -> pa.ListArray:
        vocab_indices = self._whole.find(to_utf8_bytes(pretokens))
        hits = np.flatnonzero(vocab_indices >= 0)
        misses = np.flatnonzero(vocab_indices < 0)
        single_token_ids = to_list_array(
            self._ranks[vocab_indices[hits]], np.ones(len(hits), np.int64)
        )
        return _interleave_arrays(
            (hits, single_token_ids), (misses, self._merge_all(pretokens.take(misses)))
        )

    def _merge_all(self, pretokens: pa.Array) -> pa.ListArray:
        """Apply BPE to distinct pre-tokens, caching recent results in compact Arrow arrays."""
        match_indices = pc.index_in(self._recent_pieces, pretokens)
        cache_hits = match_indices.drop_null().to_numpy()
        cache_misses = np.delete(np.arange(len(pretokens)), cache_hits)
        merged = pa.array(
            map(self._merge, to_utf8_bytes(pretokens.take(cache_misses))),
            self._recent_ids.type,
        )
        ids = _interleave_arrays(
            (cache_hits, self._recent_ids.filter(match_indices.is_valid())),
            (cache_misses, merged),
        )

        is_cacheable = pc.less_equal(pc.binary_length(pretokens), _CACHE_MAX_KEY_BYTES)
        self._recent_pieces, self._recent_ids = (
            pa.concat_arrays(
                [current.filter(is_cacheable), cached.filter(match_indices.is_null())]
            )[:_CACHE_MAX_ENTRIES]
            for current, cached in (
                (pretokens, self._recent_pieces),
                (ids, self._recent_ids),
            )
        )
        return ids

    def _merge(self, pretoken: bytes) -> list[int]:
        """Apply BPE to one pre-token and return its ids. On rank ties, merge the leftmost pair."""
        get_pair_rank = self._pair_ranks.get
        # None is a sentinel for both ends and for any part merged into its predecessor.
        parts = [None, *map(self._byte_ranks.__getitem__, pretoken), None]
        prev_indices = list(range(-1, len(parts)))
        next_indices = list(range(1, len(parts) + 1))
        pairs = enumerate(map(get_pair_rank, zip(parts, parts[1:])))
        heap = [(rank, left) for left, rank in pairs if rank is not None]
        heapify(heap)
        while heap:
            rank, left = heappop(heap)
            right = next_indices[left]
            if get_pair_rank((parts[left], parts[right])) != rank:
                continue
            parts[left], parts[right] = rank, None
            prev_index = prev_indices[left]
            next_index = next_indices[right]
            next_indices[left], prev_indices[next_index] = next_index, left
            if (pair_rank := get_pair_rank((parts[prev_index], rank))) is not None:
                heappush(heap, (pair_rank, prev_index))
            if (pair_rank := get_pair_rank((rank, parts[next_index]))) is not None:
                heappush(heap, (pair_rank, left))
        return [part for part in parts if part is not None]


def _interleave_arrays(*parts: tuple[np.ndarray, pa.Array]) -> pa.Array:
    """Combine (indices, values) pairs into one array, placing each value at its target index."""
    indices, values = zip(*parts)
    return pa.concat_arrays(values).take(np.argsort(np.concatenate(indices)))


@lru_cache(maxsize=1)
def _parse_vocabulary(listing: str, pattern: str) -> Vocabulary:
    entries = (line.split() for line in listing.splitlines() if line)
    return Vocabulary(
        {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
    )


def encode_documents(
    docs: DataFrame, vocabulary: Vocabulary, decode: bool = False
) -> DataFrame:
    """Tokenize each row's full `text` without a shuffle, returning `doc_id` and `token_ids`.

    If `decode` is true, the same task also decodes the ids into a binary `decoded` column for
    round-trip validation. Null text is treated as empty and produces no tokens. Null and duplicate
    `doc_id` values are preserved, and other columns are ignored. The vocabulary is broadcast, as
    its size is independent of the data.
    """
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encode_batch(texts: pa.Array) -> list[pa.Array]:
        token_ids = broadcast_vocab.value.encode(texts)
        return (
            [token_ids, broadcast_vocab.value.decode(token_ids)]
            if decode
            else [token_ids]
        )

    schema_ddl = (
        "token_ids array<int>, decoded binary" if decode else "token_ids array<int>"
    )
    encoded_df = docs.select(
        "doc_id", apply_text_udf("text", encode_batch, schema_ddl).alias("encoded")
    )
    return encoded_df.select("doc_id", "encoded.*")


def decode_documents(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each row's `token_ids`, returning `doc_id` and a binary `decoded` column.

    The output is binary because a token sequence may end partway through a multi-byte character.
    It is null if the list is null or contains a null or unknown id.
    """
    configure_workers(encoded_df.sparkSession)
    broadcast_vocab = encoded_df.sparkSession.sparkContext.broadcast(vocabulary)
    decode_udf = F.arrow_udf(
        lambda token_ids: broadcast_vocab.value.decode(token_ids), "binary"
    )
    return encoded_df.select("doc_id", decode_udf("token_ids").alias("decoded"))
