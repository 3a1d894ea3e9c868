"""Corpus pipeline: language ID, quality filtering, deduplication, decontamination, tokenization.

Each stage takes the SparkSession, the previous stage's output and the input directory.
All stages except the last preserve their input columns, including any extra ones. Every stage
accepts an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotline.llm.corpus import is_held_out, read_corpus_table, read_texts
from lotline.llm.decontamination import drop_contaminated
from lotline.llm.jaccard_join import JaccardJoinSettings, drop_near_duplicates
from lotline.llm.language_id import LanguageModel, filter_by_language
from lotline.llm.line_frequency import clean_documents
from lotline.llm.queries import encode_with_digests, read_vocabulary
from lotline.scratch import spool


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language classifier on labelled documents and drop documents in unknown languages.

    Texts that are null or contain no letters are dropped. A null `lang` only excludes a row from
    training, and the column is not modified. Duplicate rows are all kept or all dropped.
    """
    return filter_by_language(docs, LanguageModel.fit(docs.filter(~is_held_out())))


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip per-source boilerplate lines and drop short, repetitive or heavily stripped documents.

    Null and empty texts are dropped, and null sources are treated as a single source. Duplicate
    rows are all kept or all dropped. `n_chars` is recomputed if present.
    """
    cleaned_df = clean_documents(docs)
    if "n_chars" not in docs.columns:
        return cleaned_df
    return cleaned_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the lowest id in each cluster of near duplicates.

    Documents are linked when their five-word shingles have a Jaccard similarity of at least 80%.
    Texts with no words are kept, rows with a null id are dropped, and duplicate rows are collapsed.
    """
    return drop_near_duplicates(
        docs, JaccardJoinSettings(shingle_words=5, min_percent=80)
    )


def remove_benchmark_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps the `benchmark` table.

    Texts with no words are kept and rows with a null id are dropped. Duplicate rows are all kept
    or all dropped.
    """
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return `doc_id`, `token_ids`, the token count, and digests of the ids and decoded bytes.

    Null and empty texts produce no tokens.
    """
    return encode_with_digests(docs, read_vocabulary(spark))


STAGES = [
    ("language_id", keep_known_languages),
    ("quality_rules", apply_quality_rules),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", remove_benchmark_text),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each result to shared storage."""
    docs = read_texts(spark, sf_dir)
    for _, stage in STAGES:
        docs, _ = spool(stage(spark, docs, sf_dir))
    return docs
