"""Rule-based quality filtering: per-text metrics and per-host boilerplate line removal.

Texts are read once and reduced to a few counts and one hash per line. Only those are shuffled.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotline.llm.batches import (
    Words,
    to_utf8_bytes,
    window_coverage_mask,
    hash_bytes,
    to_list_array,
    apply_text_udf,
)
from lotline.llm.corpus import content_hash_key
from lotline.operators.joins import splittable_join
from lotline.operators.lookups import lookup_join
from lotline.scratch import spool

MIN_WORDS = 20
REPEAT_WINDOW = 8
MAX_REPEAT_PERCENT = 30

_SYMBOLS = b"#*$%&|<>"
_WHITESPACE = string.whitespace.encode()
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
_IGNORED_IN_LINES = _WHITESPACE + string.punctuation.encode()
_DIGITS_TO_ZERO = bytes.maketrans(string.digits.encode(), b"0" * 10)

_METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]
_PROFILE_SCHEMA = ", ".join(
    [
        *(f"{name} long" for name in _METRIC_COLUMNS),
        "lines array<struct<line: long, number: int, words: int>>",
    ]
)


@dataclass(frozen=True)
class BoilerplateThresholds:
    """Thresholds for removing boilerplate lines and dropping documents with too little text left.

    Attributes:
        host_share: A line is removed if it occurs in more than this fraction of a host's documents.
        min_documents: A line in at most this many documents is kept, regardless of host size.
        max_documents: A line in more than this many documents is removed, regardless of host size.
        min_share_left: A document is `depleted` if less than this fraction of its words remains.
        ample_words: A document with at least this many remaining words is never `depleted`.
    """

    host_share: float = 0.01
    min_documents: int = 5
    max_documents: int = 1_000
    min_share_left: float = 0.5
    ample_words: int = 50


def evaluate_documents(
    docs: DataFrame,
    host_col: str = "source",
    limits: BoilerplateThresholds = BoilerplateThresholds(),
) -> DataFrame:
    """Compute quality metrics, detect boilerplate lines and flag which documents to keep.

    Lines are compared after lowercasing, mapping all digits to zero and stripping ASCII whitespace
    and punctuation; a line that is then empty is always kept. Exact duplicates count as one
    document, so they do not turn each other into boilerplate and are left for deduplication.

    Returns one row per input row, with `doc_id` and

    - `n_words`, `word_chars`: counts of words (split on ASCII whitespace) and their code points;
    - `n_symbols`: the number of `#*$%&|<>` characters;
    - `n_dup_lines`: the number of non-blank lines that duplicate an earlier line of the text;
    - `n_repeat_words`: the number of words covered by 8-grams that repeat within the text;
    - `base_failed`: whether the text has under 20 words, or over 30% of them in repeated 8-grams;
    - `kept`: whether it is neither `base_failed` nor `depleted`;
    - `removed_lines`, `n_removed_words`: zero-based boilerplate line numbers, and their word count.

    A null text is treated as empty and fails. Null hosts are grouped as one host. The result
    depends only on host and text, so null and duplicate ids pass through. Other columns are
    ignored.
    """
    return _compute_verdicts(docs, host_col, limits).drop("key")


def clean_documents(
    docs: DataFrame,
    host_col: str = "source",
    limits: BoilerplateThresholds = BoilerplateThresholds(),
) -> DataFrame:
    """Return the rows that `evaluate_documents` keeps, with boilerplate lines removed from `text`.

    Duplicate rows are preserved, as are all other columns, regardless of their names.
    """
    changes = (
        _compute_verdicts(docs, host_col, limits)
        .filter(~F.col("kept") | (F.col("n_removed_words") > 0))
        .select("key", "kept", "removed_lines")
        .distinct()
    )
    keyed_docs = docs.select(
        _document_key(host_col).alias("key"), F.struct("*").alias("row")
    )
    retained_indices = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), "removed_lines"
    )
    cleaned_text = F.array_join(
        F.transform(retained_indices, lambda i: F.col("lines")[i]), "\n"
    )
    text = F.when(F.col("kept"), cleaned_text).otherwise(F.col("row.text"))
    return (
        lookup_join(keyed_docs, changes, ["key"], "left")
        .filter(F.coalesce("kept", F.lit(True)))
        .withColumn("lines", F.when(F.col("kept"), F.split("row.text", "\n")))
        .select(F.col("row").withField("text", text).alias("row"))
        .select("row.*")
    )


def _document_key(host_col: str) -> Column:
    return content_hash_key(F.xxhash64(host_col), "text")


def _compute_verdicts(
    docs: DataFrame, host_col: str, limits: BoilerplateThresholds
) -> DataFrame:
    profiles, _ = spool(
        docs.select(
            "doc_id",
            F.xxhash64(host_col).alias("host"),
            _document_key(host_col).alias("key"),
            apply_text_udf("text", _profile_texts, _PROFILE_SCHEMA).alias("profile"),
        ).select("doc_id", "host", "key", "profile.*")
    )
    lines = profiles.select("host", "key", F.inline("lines"))
    removals = (
        lookup_join(
            lines, _find_frequent_lines(profiles, lines, limits), ["host", "line"]
        )
        .groupBy("key")
        .agg(F.sort_array(F.collect_set(F.struct("number", "words"))).alias("removed"))
    )

    n_words = F.col("n_words")
    n_removed_words = F.aggregate(
        "removed.words", F.lit(0).cast("long"), lambda acc, x: acc + x
    )
    n_removed_words = F.coalesce(n_removed_words, F.lit(0))
    min_remaining_words = F.least(
        n_words * limits.min_share_left, F.lit(limits.ample_words)
    )
    depleted = n_words - n_removed_words < min_remaining_words
    failed = (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    return splittable_join(profiles, removals, ["key"], "left").select(
        "key",
        "doc_id",
        *_METRIC_COLUMNS,
        failed.alias("base_failed"),
        (~failed & ~depleted).alias("kept"),
        depleted.alias("depleted"),
        F.coalesce("removed.number", F.array()).alias("removed_lines"),
        n_removed_words.alias("n_removed_words"),
    )


def _find_frequent_lines(
    profiles: DataFrame, lines: DataFrame, limits: BoilerplateThresholds
) -> DataFrame:
    """Return lines over their host's threshold. Distinct counts mitigate host and line skew."""
    hosts = profiles.groupBy("host").agg(
        F.count_distinct("key.high").alias("host_documents")
    )
    doc_freqs = lines.groupBy("host", "line").agg(
        F.count_distinct("key.high").alias("documents")
    )
    threshold = F.least(
        F.col("host_documents") * limits.host_share, F.lit(limits.max_documents)
    )
    return (
        splittable_join(
            doc_freqs.filter(F.col("documents") > limits.min_documents), hosts, ["host"]
        )
        .filter(F.col("documents") > threshold)
        .select("host", "line")
    )


def _profile_texts(texts: pa.Array) -> tuple:
    words = Words.of(texts)
    encoded = to_utf8_bytes(texts)
    repeat_starts = words.repeated_windows(words.hashes(), REPEAT_WINDOW)
    repeat_mask = window_coverage_mask(repeat_starts, REPEAT_WINDOW, len(words.ids))
    return (
        words.counts,
        [
            len(text.translate(None, _WHITESPACE + _CONTINUATION_BYTES))
            for text in encoded
        ],
        [len(text) - len(text.translate(None, _SYMBOLS)) for text in encoded],
        [_count_duplicate_lines(text) for text in encoded],
        np.bincount(words.owners[repeat_mask], minlength=len(texts)),
        _hash_lines(texts),
    )


def _count_duplicate_lines(text: bytes) -> int:
    non_blank_lines = [line for line in text.split(b"\n") if line.strip()]
    return len(non_blank_lines) - len(set(non_blank_lines))


def _hash_lines(texts: pa.Array) -> pa.ListArray:
    line_keys = []
    line_numbers = []
    word_counts = []
    sizes = []
    for text in to_utf8_bytes(pc.utf8_lower(texts)):
        start_offset = len(line_numbers)
        for line_number, line in enumerate(text.split(b"\n")):
            if line_key := line.translate(_DIGITS_TO_ZERO, _IGNORED_IN_LINES):
                line_keys.append(line_key)
                line_numbers.append(line_number)
                word_counts.append(len(line.split()))
        sizes.append(len(line_numbers) - start_offset)
    columns = [
        hash_bytes(line_keys).view(np.int64),
        np.int32(line_numbers),
        np.int32(word_counts),
    ]
    return to_list_array(
        pa.StructArray.from_arrays(columns, ["line", "number", "words"]), sizes
    )
