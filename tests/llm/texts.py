"""Synthetic text generators, edge-case data and helpers for the corpus tests."""

import random
import re
import string

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.support import to_multiset

TEXTS_SCHEMA = "doc_id long, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two Words",
    "É é ß İ 語 😀 \x00\x1c",
    "123 !?",
]

# Column names the operators use internally, for testing name collisions.
CONFLICTING_COLUMNS = "key row count size score text_hash group host kept words position term label".split()


def prose(
    seed,
    words,
    syllables=("ka", "lo", "mi", "ren", "tu", "sa", "vo", "ne", "dri", "pa"),
):
    """Generate a string of synthetic words, deterministic for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(words)
    )


def replace_random_words(text, seed, num_edits):
    """Replace `num_edits` randomly chosen words in `text` with unique tokens."""
    rng, words = random.Random(seed), text.split()
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"x{seed}y{position}"
    return " ".join(words)


def ascii_lower(text):
    return (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )


def split_on_whitespace(text):
    return re.findall(r"[^ \t-\r]+", text or "")


def tokenize_normalized(text):
    return re.findall(r"[0-9a-z\x80-\U0010ffff]+", ascii_lower(text))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("mine") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def read_parquet_rows(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def assert_matches_sql(result_df: DataFrame, data_dir, table_name, sql):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
            table_name
        )
        expected = connection.sql(sql).to_arrow_table()
    actual = result_df.toArrow()
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert to_multiset(actual) == to_multiset(expected)
