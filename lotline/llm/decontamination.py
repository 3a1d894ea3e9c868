"""Detect benchmark contamination in training documents using a positional index of the corpus."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotline.llm.corpus import tokenize_words, exclude_documents
from lotline.llm.positional_index import PositionalIndex
from lotline.operators.joins import splittable_join
from lotline.scratch import spool


@dataclass(frozen=True)
class ContaminationRule:
    """Matching settings and the threshold for flagging a document as contaminated.

    Attributes:
        window_words: The n-gram length in words. Shorter benchmark items are matched in full.
        min_percent: The minimum percentage of matched words that marks a document as contaminated.
        slop: The maximum word displacement in a near match. Near matches are reported but do not
            count as hits.
    """

    window_words: int = 13
    min_percent: int = 5
    slop: int = 1


def extract_benchmark_ngrams(benchmark_df: DataFrame, n: int) -> DataFrame:
    """Return each item's word n-grams as `item_id`, `words` and their hash, `phrase_id`."""
    last_start = F.greatest(F.size("item") - n + 1, F.lit(1))
    ngrams = F.transform(
        F.sequence(F.lit(1), last_start), lambda start: F.slice("item", start, n)
    )
    return (
        benchmark_df.select("item_id", tokenize_words("text").alias("item"))
        .select("item_id", F.explode(ngrams).alias("words"))
        .filter(F.size("words") > 0)
        .withColumn("phrase_id", F.xxhash64("words"))
    )


def measure_contamination(
    index: PositionalIndex,
    benchmark_df: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
) -> DataFrame:
    """Measure each indexed document's overlap with `benchmark_df` (`item_id`, `text`).

    Returns one row per `doc_id` with `n_words`; `n_hit`, the number of words covered by exact
    n-gram matches; `item_ids`, the sorted ids of the items with such a match; `contaminated`; and
    `n_near`, the number of near matches, in which words are displaced.

    Documents and items that are null or have no words never match. Duplicate items count once. An
    item with a null id produces hits but is omitted from `item_ids`. Other columns are ignored.
    """
    ngrams_df = extract_benchmark_ngrams(benchmark_df, rule.window_words)
    matches_df, _ = spool(
        index.search(ngrams_df.select("phrase_id", "words").distinct(), rule.slop)
    )
    exact_df = matches_df.filter(F.col("distance") == 0)

    start = F.col("start")
    end = F.col("start") + F.col("length")
    preceding_window = (
        Window.partitionBy("doc_id")
        .orderBy(start)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    added_coverage = F.greatest(
        end - F.greatest(start, F.max(end).over(preceding_window)), F.lit(0)
    )
    hits_df = (
        exact_df.select("doc_id", added_coverage.alias("words"))
        .groupBy("doc_id")
        .agg(F.sum("words").alias("n_hit"))
    )
    items_df = (
        splittable_join(
            exact_df.select("doc_id", "phrase_id").distinct(),
            ngrams_df.select("phrase_id", "item_id").distinct(),
            ["phrase_id"],
        )
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    )
    near_matches_df = (
        matches_df.filter(F.col("distance") > 0)
        .groupBy("doc_id")
        .agg(F.count("*").alias("n_near"))
    )

    report_df = index.lengths()
    for metric_df in (hits_df, items_df, near_matches_df):
        report_df = report_df.join(metric_df, "doc_id", "left")
    n_hit = F.coalesce("n_hit", F.lit(0))
    return report_df.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        ((n_hit > 0) & (100 * n_hit >= rule.min_percent * F.col("n_words"))).alias(
            "contaminated"
        ),
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
    )


def drop_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
) -> DataFrame:
    """Drop contaminated documents from `docs_df`, preserving all columns.

    Null and empty texts are kept. Rows with a null id are dropped, and rows that share an id are
    kept or dropped together.
    """
    report_df = measure_contamination(
        PositionalIndex.build(docs_df), benchmark_df, replace(rule, slop=0)
    )
    return exclude_documents(docs_df, report_df.filter("contaminated"))
