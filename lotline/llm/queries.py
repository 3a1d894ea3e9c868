"""Queries that apply each operator to a full input table and return one result per input row."""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotline.llm.byte_bpe import Vocabulary, encode_documents
from lotline.llm.corpus import is_held_out, read_corpus_table, read_texts
from lotline.llm.decontamination import measure_contamination
from lotline.llm.jaccard_join import JaccardJoinSettings, cluster_similar_documents
from lotline.llm.language_id import LanguageModel, identify_languages
from lotline.llm.license_scan import scan_licenses
from lotline.llm.license_templates import BASE_PHRASES, NOTICES
from lotline.llm.line_frequency import evaluate_documents
from lotline.llm.main_text import extract_main_text
from lotline.llm.neighbour_vote import NeighbourModel, score_quality
from lotline.llm.positional_index import PositionalIndex

GOOD_QUALITY_SCORE = 0.7
VOCABULARY_FILE = "byte_bpe_50k.tiktoken"


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's quality metrics and its verdict after per-source boilerplate removal."""
    verdicts = evaluate_documents(read_texts(spark, data_dir))
    n_removed_lines = F.size("removed_lines").cast("long")
    return verdicts.withColumn("n_removed_lines", n_removed_lines).drop("removed_lines")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document using the quality labels of its neighbours in the training split."""
    docs = read_texts(spark, data_dir)
    labels = read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())
    model = NeighbourModel.fit(
        docs, labels.select("doc_id", F.col("quality").alias("label"))
    )
    return score_quality(docs, model).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= GOOD_QUALITY_SCORE).cast("int").alias("predicted"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents with at least 90% Jaccard similarity over three-word shingles."""
    settings = JaccardJoinSettings(shingle_words=3, min_percent=90)
    return cluster_similar_documents(read_texts(spark, data_dir), settings)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document with a model fitted on the training split."""
    docs = read_texts(spark, data_dir)
    predictions = identify_languages(
        docs, LanguageModel.fit(docs.filter(~is_held_out()))
    )
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), *predictions.columns[1:]
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    texts = extract_main_text(read_texts(spark, data_dir, "pages"))
    n_chars = F.length("text").cast("long").alias("n_chars")
    return texts.select(
        "page_id", "url", "text", n_chars, "n_blocks", "n_repeated_blocks"
    )


def read_vocabulary(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> Vocabulary:
    """Read the 50k byte-level vocabulary, by default from the local directory in TOKENIZER_DIR."""
    vocabulary_dir = (
        tokenizer_dir or f"file://{Path(os.environ['TOKENIZER_DIR']).absolute()}"
    )
    return Vocabulary.read(spark, f"{vocabulary_dir}/{VOCABULARY_FILE}")


def encode_with_digests(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return each document's `token_ids`, token count, and digests of the ids and decoded text."""
    return encode_documents(docs, vocabulary, decode=True).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
    )


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, returning digests for comparison with other tokenizers."""
    vocabulary = read_vocabulary(spark, tokenizer_dir)
    return encode_with_digests(read_texts(spark, data_dir), vocabulary).drop(
        "token_ids"
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every document's license labels and the positions of exact base phrase matches."""
    spans, lengths = scan_licenses(read_texts(spark, data_dir), BASE_PHRASES + NOTICES)
    is_base = F.col("exact") & (F.col("template") < len(BASE_PHRASES))
    base_start = F.when(is_base, F.col("first_word"))
    match_summary = spans.groupBy("doc_id").agg(
        F.count(base_start).alias("n_base"),
        F.min(base_start).alias("first_word"),
        F.max(base_start).alias("last_word"),
        F.collect_set(F.when(is_base, F.col("label"))).alias("base_labels"),
        F.collect_set("label").alias("labels"),
        F.max("score").alias("score"),
    )
    return lengths.join(match_summary, "doc_id", "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_base", F.lit(0)).alias("n_base"),
        "first_word",
        "last_word",
        *(
            F.concat_ws(",", F.sort_array(name)).alias(name)
            for name in ("base_labels", "labels")
        ),
        F.coalesce("score", F.lit(0.0)).alias("score"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's overlap with the benchmark and which items it matches."""
    index = PositionalIndex.build(read_texts(spark, data_dir))
    report = measure_contamination(
        index, read_corpus_table(spark, data_dir, "benchmark")
    )
    item_ids_csv = F.concat_ws(
        ",", F.sort_array(F.col("item_ids").cast("array<string>"))
    )
    return report.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
        "n_near",
    )
