"""Corpus table readers and column expressions shared by several operators."""

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotline.functions.text import ColumnOrName
from lotline.operators.lookups import lookup_join
from lotline.sources import files

# All ASCII characters except digits and lowercase letters.
_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Spark's minimum input split size.
_MIN_SPLIT_BYTES = 4 << 20


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table: `documents`, `pages`, `conversations`, `labels` or `benchmark`."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def read_texts(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read a table for expensive per-row work, repartitioning it if too small to use all cores."""
    df = read_corpus_table(spark, data_dir, table_name)
    num_cores = spark.sparkContext.defaultParallelism
    num_splits = (
        files.total_bytes(spark, f"{data_dir}/{table_name}.parquet") / _MIN_SPLIT_BYTES
    )
    return df.repartition(num_cores) if 2 * num_splits < num_cores else df


def tokenize_words(text: ColumnOrName) -> Column:
    """Lowercase A-Z and split on non-alphanumeric ASCII characters. Null gives an empty array."""
    lowercased = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    # Splitting is several times faster than extracting matches of the negated pattern.
    return F.array_remove(F.split(F.coalesce(lowercased, F.lit("")), _SEPARATORS), "")


def content_hash_key(*cols: ColumnOrName) -> Column:
    """Build a non-null 128-bit hash key for joining results back to their source rows."""
    return F.struct(
        F.xxhash64(F.lit(1), *cols).alias("high"),
        F.xxhash64(F.lit(2), *cols).alias("low"),
    )


def is_held_out(id_col: str = "doc_id") -> Column:
    """Return whether a document is in the 25% holdout split, which must not be used for training."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 4 == 2


def exclude_documents(docs_df: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Drop rows whose `doc_id` is null or appears in `excluded_df`, preserving all columns."""
    packed_df = docs_df.filter(F.col("doc_id").isNotNull()).select(
        "doc_id", F.struct("*").alias("row")
    )
    return lookup_join(
        packed_df, excluded_df.select("doc_id"), ["doc_id"], "left_anti"
    ).select("row.*")
