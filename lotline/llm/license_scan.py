"""License text detection by diagonal voting, using only DataFrame functions.

Every word n-gram that a text shares with a template votes for a diagonal: its position in the text
minus its position in the template. An exact match puts all its votes on one diagonal. Each inserted
or deleted word shifts later votes to an adjacent one, so nearby diagonals are merged into spans.
"""

import json
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotline.llm.corpus import tokenize_words
from lotline.llm.license_templates import TEMPLATES, LicenseTemplate
from lotline.operators.lookups import lookup_join
from lotline.scratch import spool


class LicenseScan(NamedTuple):
    """Results of a single-pass license scan.

    Attributes:
        spans: `doc_id`, `template` (its index), `label`, `first_word` and `last_word`
            (zero-based), `exact` (true for a verbatim match) and `score`.
        lengths: The `doc_id` and `n_words` of every input row.
    """

    spans: DataFrame
    lengths: DataFrame


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    gram_words: int = 3,
    max_drift: int = 4,
    min_score: float = 0.8,
) -> LicenseScan:
    """Find the spans of each `text` that match one of `templates`, using `tokenize_words` tokens.

    Diagonals up to `max_drift` apart are merged, except that an exact match is always a separate
    span. A span's `score` is the number of matched template words divided by the length of the
    span or of the template, whichever is longer. A span must reach `min_score` and contain the
    template's required words.

    Null or empty texts and rows with a null id produce no spans. Rows with the same id are matched
    as one document. Other columns are ignored. Templates must have at least `gram_words` words.
    """
    template_df = _tokenize_templates(docs.sparkSession, templates, gram_words)
    ngram_index = _explode_ngrams(template_df.select("template", "words"), gram_words)
    ngram_index = ngram_index.toDF("template", "offset", "hash", "expected")
    texts = docs.select("doc_id", tokenize_words("text").alias("words"))
    ngrams = _explode_ngrams(
        texts.withColumn("n_words", F.size("words").cast("long")), gram_words
    )
    matches, _ = spool(
        lookup_join(
            ngrams, ngram_index.filter(F.col("hash").isNotNull()), ["hash"], "left"
        ).filter(F.col("template").isNotNull() | F.col("hash").isNull())
    )

    # Compare the actual words to rule out hash collisions.
    diagonals = (
        matches.filter(
            F.col("doc_id").isNotNull() & (F.col("gram") == F.col("expected"))
        )
        .groupBy(
            "doc_id",
            "template",
            (F.col("position") - F.col("offset")).alias("diagonal"),
        )
        .agg(F.collect_set("offset").alias("offsets"))
    )
    enriched = lookup_join(diagonals, template_df.drop("words"), ["template"])
    spans = _verify_spans(
        _merge_adjacent_diagonals(enriched, gram_words, max_drift),
        gram_words,
        min_score,
    )
    return LicenseScan(
        spans, matches.filter(F.col("hash").isNull()).select("doc_id", "n_words")
    )


def _tokenize_templates(
    spark: SparkSession, templates: Sequence[LicenseTemplate], gram_words: int
) -> DataFrame:
    """Return one row per `template`: its `label`, `words`, `length` and `required` word offsets."""
    template_array = F.from_json(
        F.lit(json.dumps([template._asdict() for template in templates])),
        "array<struct<label: string, text: string, required: string>>",
    )
    words = tokenize_words("col.text")
    required = tokenize_words("col.required")
    error = F.raise_error(
        F.concat(F.lit("template shorter than a k-gram: "), "col.text")
    )
    offsets = F.transform(
        words, lambda word, i: F.when(F.array_contains(required, word), i)
    )
    return (
        spark.range(1, numPartitions=1)
        .select(F.posexplode(template_array))
        .select(
            F.col("pos").alias("template"),
            "col.label",
            words.alias("words"),
            F.when(F.size(words) >= gram_words, F.size(words))
            .otherwise(error)
            .alias("length"),
            F.array_compact(offsets).alias("required"),
        )
    )


def _explode_ngrams(df: DataFrame, n: int) -> DataFrame:
    """Explode `words` into one row per n-gram, with its `position`, `hash` and words (`gram`).

    Each text ends with an extra sentinel row whose hash is null.
    """
    row_count = F.greatest(F.size("words") - n + 1, F.lit(0)) + 1
    shifted_words = (
        F.slice("words", i + 1, row_count).alias(f"word_{i}") for i in range(n)
    )
    passthrough_cols = df.drop("words").columns
    ngrams = df.select(
        *passthrough_cols,
        F.posexplode_outer(F.arrays_zip(*shifted_words)).alias("position", "gram"),
    )
    ngram_hash = F.when(F.col(f"gram.word_{n - 1}").isNotNull(), F.xxhash64("gram"))
    return ngrams.select(
        *passthrough_cols, "position", ngram_hash.alias("hash"), "gram"
    )


def _merge_adjacent_diagonals(
    diagonals: DataFrame, gram_words: int, max_drift: int
) -> DataFrame:
    diagonal = F.col("diagonal")
    window = Window.partitionBy("doc_id", "template", "exact").orderBy(diagonal)
    continues_span = ~F.col("exact") & (
        diagonal - F.lag(diagonal).over(window) <= max_drift
    )
    return (
        diagonals.withColumn(
            "exact", F.size("offsets") == F.col("length") - gram_words + 1
        )
        .withColumn("opens", F.when(continues_span, 0).otherwise(1))
        .withColumn("span", F.sum("opens").over(window))
        .groupBy("doc_id", "template", "exact", "span", "label", "length", "required")
        .agg(
            F.min(diagonal + F.array_min("offsets")).cast("long").alias("first_word"),
            F.max(diagonal + F.array_max("offsets") + gram_words - 1)
            .cast("long")
            .alias("last_word"),
            F.flatten(F.collect_set("offsets")).alias("offsets"),
        )
    )


def _verify_spans(spans: DataFrame, gram_words: int, min_score: float) -> DataFrame:
    def expand_to_word_offsets(offset: Column) -> Column:
        return F.sequence(offset, offset + gram_words - 1)

    matched = F.array_distinct(
        F.flatten(F.transform("offsets", expand_to_word_offsets))
    )
    max_length = F.greatest("length", F.col("last_word") - F.col("first_word") + 1)
    return (
        spans.withColumn("score", F.size(matched) / max_length)
        .filter(
            (F.col("score") >= min_score)
            & (F.size(F.array_except("required", matched)) == 0)
        )
        .select(
            "doc_id", "template", "label", "first_word", "last_word", "exact", "score"
        )
    )
