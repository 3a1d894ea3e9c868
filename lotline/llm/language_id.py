"""Language identification by cross-parsing.

Based on Ziv and Merhav, "A measure of relative entropy between individual sequences with
application to universal classification" (1993). A text is greedily split into the longest phrases
that occur in a language's reference text. Each phrase costs the bits needed to encode its offset in
that reference, which makes references of different lengths comparable. The language with the lowest
cost is predicted.
"""

from collections.abc import Collection
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotline.functions.text import ColumnOrName
from lotline.llm.batches import to_utf8_bytes, apply_text_udf
from lotline.llm.suffix_automaton import CrossParser
from lotline.operators.dedup import top_n_per_group

UNDETERMINED = "und"

# Every task holds the automata for all references in memory, at up to 2 KB per byte of text.
MAX_MODEL_BYTES = 1 << 20

_EXCERPT_CHARS = 256

# Oversampling factor. Bounds the shuffle while leaving headroom for duplicates and blank texts.
_SPARE = 10

# Adjacent phrases are not independent evidence, so it takes this many bits to double the odds.
_BITS_PER_DOUBLING = 8

_ASCII_NON_LETTER_BYTES = bytes(code for code in range(128) if not chr(code).isalpha())
_NON_LETTERS_TO_SPACE = bytes.maketrans(
    _ASCII_NON_LETTER_BYTES, b" " * len(_ASCII_NON_LETTER_BYTES)
)


@dataclass(frozen=True)
class LanguageModel:
    """The supported `languages` in alphabetical order, each with its normalised reference text."""

    languages: tuple[str, ...]
    references: tuple[bytes, ...]

    @classmethod
    def fit(
        cls,
        labelled_docs: DataFrame,
        sample_documents: int = 400,
        reference_bytes: int = 32_768,
    ) -> "LanguageModel":
        """Build the reference texts from a bounded sample of the `text` and `lang` columns.

        For each language, a short passage is sampled from each of up to `sample_documents` texts.
        The passages are concatenated and truncated to `reference_bytes`. Sampling is hash-based, so
        row order does not matter. Rows with no language or no letters are ignored, and passages are
        deduplicated. Raises `ValueError` if the combined references could exceed `MAX_MODEL_BYTES`.
        """
        labelled_docs = labelled_docs.filter(F.col("lang") != UNDETERMINED)
        max_languages = MAX_MODEL_BYTES // reference_bytes
        counts = labelled_docs.groupBy("lang").count().take(max_languages + 1)
        if len(counts) > max_languages:
            raise ValueError(
                f"more than {max_languages} languages need a lower reference_bytes"
            )
        if not counts:
            return cls((), ())

        max_start = F.greatest(F.length("text") - _EXCERPT_CHARS, F.lit(0)) + 1
        start = (F.pmod(F.xxhash64("text"), max_start) + 1).cast("int")
        doc_count = F.create_map(*(F.lit(value) for row in counts for value in row))[
            F.col("lang")
        ]
        is_sampled = (
            F.pmod(F.xxhash64("lang", "text"), doc_count) < _SPARE * sample_documents
        )
        passages = (
            labelled_docs.filter(is_sampled)
            .select("lang", F.substring("text", start, _EXCERPT_CHARS).alias("passage"))
            .filter(F.col("passage").rlike(r"\p{L}"))
            .distinct()
        )
        order_by = [F.xxhash64("passage"), "passage"]
        sample = top_n_per_group(passages, ["lang"], order_by, sample_documents, "rank")
        sorted_passages = F.sort_array(F.collect_list(F.struct("rank", "passage")))[
            "passage"
        ]
        lang_texts = sample.groupBy("lang").agg(
            F.array_join(sorted_passages, " ").alias("text")
        )
        rows = sorted(lang_texts.collect())
        references = normalise_texts(pa.array([row.text for row in rows], pa.string()))
        return cls(
            tuple(row.lang for row in rows),
            tuple(text[:reference_bytes] for text in references),
        )

    @cached_property
    def parsers(self) -> list[CrossParser]:
        """The suffix automata, built per task because they are far larger than the references."""
        return [CrossParser(reference) for reference in self.references]

    def predict(self, text: ColumnOrName) -> Column:
        """Return a struct of `lang_pred`, `score` and `bits_per_byte`, computed on the full text.

        `score` is the predicted language's share of the odds, from 0 to 1; it is near 0 for an
        unknown script. `bits_per_byte` is the estimated cross-entropy. Ties resolve to the first
        language. If the text is null or has no letters, or the model has no languages, the result
        is `und` with score 0 and null `bits_per_byte`.
        """
        schema = "lang_pred string, score double, bits_per_byte double"
        return apply_text_udf(text, partial(_predict, self), schema)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's `doc_id` and language prediction. Null and duplicate ids pass through."""
    return docs.select("doc_id", model.predict("text").alias("found")).select(
        "doc_id", "found.*"
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: Collection[str] | None = None,
    min_score: float = 0.5,
) -> DataFrame:
    """Return the rows, unchanged, whose `text` is in one of `languages` with at least `min_score`.

    `languages` defaults to all of the model's languages. Undetermined texts, including null and
    empty ones, are dropped. The filter depends only on `text`, so duplicate rows are all kept or
    all dropped.
    """
    allowed_langs = list(model.languages if languages is None else languages)
    return (
        docs.select(F.struct("*").alias("row"), model.predict("text").alias("found"))
        .filter(
            F.col("found.lang_pred").isin(allowed_langs)
            & (F.col("found.score") >= min_score)
        )
        .select("row.*")
    )


def normalise_texts(texts: pa.Array) -> list[bytes]:
    """Return space-padded lowercase UTF-8, collapsing runs of ASCII non-letters to one space."""
    return [
        b" ".join([b"", *text.translate(_NON_LETTERS_TO_SPACE).split(), b""])
        for text in to_utf8_bytes(pc.utf8_lower(texts))
    ]


def _predict(model: LanguageModel, texts: pa.Array) -> tuple:
    if not model.languages:
        return [UNDETERMINED] * len(texts), np.zeros(len(texts)), [None] * len(texts)
    normalised = normalise_texts(texts)
    phrase_counts = np.array(
        [parser.count_phrases(normalised) for parser in model.parsers]
    )
    # A phrase is encoded as an offset into the reference or, failing that, one of 256 byte values.
    bits = phrase_counts.T * np.log2(
        [len(reference) + 256 for reference in model.references]
    )
    min_bits = bits.min(axis=1)
    # The raw encoding cost of 8 bits per byte is the baseline for all unknown languages.
    lengths = np.array([len(text) for text in normalised])
    log_odds = (
        min_bits[:, None] - np.column_stack([bits, 8 * lengths])
    ) / _BITS_PER_DOUBLING

    has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)
    predicted_indices = np.where(has_letter, bits.argmin(axis=1), len(model.languages))
    return (
        pa.array([*model.languages, UNDETERMINED]).take(predicted_indices),
        has_letter * np.exp2(-np.logaddexp2.reduce(log_odds, axis=1)),
        pa.array(min_bits / lengths, mask=~has_letter),
    )
