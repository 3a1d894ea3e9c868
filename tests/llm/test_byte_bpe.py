"""Test that BPE token IDs match tiktoken's and that decoding restores the text."""

import base64
import hashlib
import os
import sys
import unicodedata
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from lotline.llm.byte_bpe import (
    SPLIT_PATTERN,
    Vocabulary,
    decode_documents,
    encode_documents,
)
from lotline.llm.perfect_hash import PerfectHash
from lotline.llm.queries import VOCABULARY_FILE, read_vocabulary, token_digests
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    TEXTS_SCHEMA,
    prose,
    read_parquet_rows,
    with_conflicting_columns,
)
from tests.support import to_multiset, table


@pytest.fixture(scope="module")
def vocabulary(spark):
    return read_vocabulary(spark)


@pytest.fixture(scope="module")
def expected_ids():
    lines = Path(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    reference_encoder = tiktoken.Encoding(
        "expected", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: reference_encoder.encode_ordinary(text or "")


@given(
    st.lists(st.binary(max_size=6), min_size=1, max_size=200, unique=True),
    st.binary(min_size=7),
)
def test_hash_is_minimal_and_perfect(keys, unknown_key):
    perfect_hash = PerfectHash(keys)
    assert sorted(perfect_hash.slots(keys)) == list(range(len(keys)))
    assert perfect_hash.find(np.array([*keys, unknown_key], object)).tolist() == [
        *range(len(keys)),
        -1,
    ]


def test_corpus_digests_match_tiktoken(spark, corpus, expected_ids):
    def compute_digests(doc_id, text):
        ids = expected_ids(text)
        joined_ids = " ".join(map(str, ids))
        return (
            doc_id,
            len(ids),
            *(hashlib.sha256(s.encode()).hexdigest() for s in (joined_ids, text)),
        )

    expected = [
        compute_digests(row["doc_id"], row["text"])
        for row in read_parquet_rows(corpus, "documents")
    ]
    assert to_multiset(token_digests(spark, corpus)) == to_multiset(expected)


@settings(deadline=None, max_examples=300)
@given(st.lists(st.text("aelrstv'A 1\n\t\x1c\x85 .é語😀", max_size=30), min_size=1))
def test_mixed_characters_match_tiktoken_and_round_trip(
    vocabulary, expected_ids, texts
):
    encoded = vocabulary.encode(pa.array(texts))
    assert encoded.to_pylist() == [expected_ids(text) for text in texts]
    assert vocabulary.decode(encoded).to_pylist() == [text.encode() for text in texts]


def test_encoding_matches_tiktoken_across_unicode_scripts(vocabulary, expected_ids):
    code_points = [*range(0x3100), *range(0x3100, sys.maxunicode, 23)]
    assigned_chars = (
        chr(code)
        for code in code_points
        if unicodedata.category(chr(code)) not in ("Cn", "Cs")
    )
    texts = [
        f"a{character}'s 1{character} {character}  ." for character in assigned_chars
    ]
    assert vocabulary.encode(pa.array(texts)).to_pylist() == [
        expected_ids(text) for text in texts
    ]


def test_edge_case_long_and_duplicate_rows_round_trip(spark, vocabulary, expected_ids):
    texts = [
        *EDGE_CASE_TEXTS,
        "<|endoftext|>",
        "ab" * 30_000,
        " " * 5_000,
        prose(1, 350_000),
    ]
    rows = [*enumerate(texts), (3, "one"), (None, "no id")]
    encoded = encode_documents(
        with_conflicting_columns(table(spark, TEXTS_SCHEMA, rows)), vocabulary
    )
    assert to_multiset(encoded) == to_multiset(
        (doc_id, expected_ids(text)) for doc_id, text in rows
    )
    decoded = decode_documents(encoded, vocabulary)
    assert to_multiset(decoded) == to_multiset(
        (doc_id, (text or "").encode()) for doc_id, text in rows
    )


def test_invalid_token_ids_decode_to_null(spark, vocabulary):
    token_id_lists = [None, [None], [-1], [64, 50_256], [], [127]]
    encoded = table(
        spark, "doc_id long, token_ids array<int>", enumerate(token_id_lists)
    )
    expected = [None, None, None, None, b"", b"\xc3"]
    assert to_multiset(decode_documents(encoded, vocabulary)) == to_multiset(
        enumerate(expected)
    )


def test_empty_input_returns_no_tokens(spark, vocabulary):
    encoded = encode_documents(table(spark, TEXTS_SCHEMA, []), vocabulary)
    assert decode_documents(encoded, vocabulary).collect() == []


def test_vocabulary_must_cover_all_bytes():
    with pytest.raises(ValueError, match="256 bytes"):
        Vocabulary({b"a": 0})
