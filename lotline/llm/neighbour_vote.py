"""A k-nearest-neighbours (k-NN) document quality classifier.

Each text is a bag of terms: its words, plus each word's shape, length and repetition features.
Latent semantic analysis (LSA), fitted on a bounded labelled sample, reduces these to
low-dimensional vectors. The sample's vectors are broadcast, and documents are compared with all of
them in batches.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotline.llm.batches import Words, to_list_array, apply_text_udf
from lotline.operators.lookups import lookup_join

# Sizes of the four feature groups: hashed words, word shapes, word lengths and repetition types.
_WORDS = 484
_SHAPES = 4 * 128
_LENGTHS = 24
_REPEATS = 4
NUM_TERMS = _WORDS + _SHAPES + _LENGTHS + _REPEATS


@dataclass(frozen=True)
class NeighbourModel:
    """Labelled examples embedded in a latent space.

    Attributes:
        basis: Projection matrix from term weights to latent vectors.
        vectors: One L2-normalised row per example.
        labels: Each example's label, from 0 to 1.
    """

    basis: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_examples: int = 4096,
        dimensions: int = 48,
    ) -> "NeighbourModel":
        """Fit on at most `max_examples` documents labelled in `labels` (`doc_id`, `label`).

        Documents are sampled by a hash of the id. The limit also bounds the data collected to the
        driver, at 4 KB per example. Null labels, labels with no matching document and texts without
        words are ignored. Multiple labels for the same document are averaged.
        """
        doc_labels = (
            labels.filter(F.col("label").isNotNull())
            .groupBy("doc_id")
            .agg(F.avg(F.col("label").cast("double")).alias("label"))
            .join(docs.select("doc_id"), "doc_id", "left_semi")
        )
        sampled_labels = doc_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
            max_examples
        )
        features = apply_text_udf(
            "text", _compute_term_weight_lists, "weights array<float>"
        )["weights"]
        examples = (
            lookup_join(docs.select("doc_id", "text"), sampled_labels, ["doc_id"])
            .groupBy("doc_id", "label")
            .agg(F.max("text").alias("text"))
            .select("doc_id", "label", features.alias("weights"))
            .toArrow()
            .sort_by("doc_id")
        )
        weights = pc.list_flatten(examples["weights"]).to_numpy().reshape(-1, NUM_TERMS)
        has_words = weights.any(axis=1)
        weights = weights[has_words]

        idf = 1 + np.log((1 + len(weights)) / (1 + np.count_nonzero(weights, axis=0)))
        tfidf = _l2_normalise_rows(weights * idf)
        _, eigenvectors = np.linalg.eigh(tfidf.T @ tfidf)
        top_components = eigenvectors[:, ::-1][:, : min(dimensions, len(weights))]
        basis = idf[:, None] * top_components
        return cls(
            basis,
            _l2_normalise_rows(weights @ basis),
            examples["label"].to_numpy()[has_words],
        )

    def embed(self, texts: pa.Array) -> np.ndarray:
        """Return each text's L2-normalised latent vector, or a zero vector if it has no words."""
        return _l2_normalise_rows(compute_term_weights(texts) @ self.basis)

    def vote(self, texts: pa.Array, neighbours: int) -> np.ndarray:
        """Average the labels of each text's nearest neighbours, weighted by cosine similarity."""
        if not len(self.labels):
            return np.full(len(texts), 0.5)
        similarities = self.embed(texts) @ self.vectors.T
        kth_index = max(len(self.labels) - neighbours, 0)
        # Allow a tolerance so floating-point error does not break ties between neighbours.
        threshold = (
            np.partition(similarities, kth_index, axis=1)[:, kth_index, None] - 1e-12
        )
        similarities *= similarities > np.maximum(threshold, 0)
        total_weight = similarities.sum(axis=1)
        return (
            similarities @ self.labels / np.where(total_weight > 0, total_weight, 1)
        ).round(9)


def score_quality(
    docs: DataFrame, model: NeighbourModel, neighbours: int = 9
) -> DataFrame:
    """Return each row's `doc_id` and a quality `score` from 0 to 1, computed on its full `text`.

    Uses the `neighbours` nearest examples, including ties at the cutoff. A text that is null, has
    no words or is not similar to any example scores 0; a model with no examples scores every text
    0.5. The score depends only on the text, so null and duplicate ids pass through. Other columns
    are ignored.
    """
    model_bc = docs.sparkSession.sparkContext.broadcast(model)
    prediction = apply_text_udf(
        "text", lambda texts: [model_bc.value.vote(texts, neighbours)], "score double"
    )
    return docs.select("doc_id", prediction["score"].alias("score"))


def compute_term_weights(texts: pa.Array) -> np.ndarray:
    """Return the document-term matrix of square-root term frequencies."""
    words = Words.of(texts)
    hashes = words.hashes()
    repeat_flags = np.zeros(len(hashes), np.int64)
    repeat_flags[1:] = (np.diff(words.ids) == 0) & (np.diff(words.owners) == 0)
    repeat_flags[words.repeated_windows(hashes, 3)] += 2
    lengths = np.minimum(pc.utf8_length(words.vocabulary).to_numpy(), _LENGTHS - 1)

    def count_terms(term_ids: np.ndarray, n_terms: int) -> np.ndarray:
        flat_indices = words.owners * n_terms + term_ids
        return np.bincount(flat_indices, minlength=len(texts) * n_terms).reshape(
            -1, n_terms
        )

    counts = [
        count_terms((hashes % _WORDS).astype(np.int64), _WORDS),
        count_terms(_compute_word_shapes(words.vocabulary)[words.ids], _SHAPES),
        count_terms(lengths[words.ids], _LENGTHS),
        count_terms(repeat_flags, _REPEATS),
    ]
    return np.sqrt(np.hstack(counts).astype(np.float32))


def _compute_word_shapes(vocabulary: pa.Array) -> np.ndarray:
    """Encode each word's casing and trailing ASCII non-letter, if any, as a shape id."""
    checks = (pc.utf8_is_lower, pc.utf8_is_title, pc.utf8_is_upper)
    case = np.select(
        [check(vocabulary).to_numpy(zero_copy_only=False) for check in checks],
        [1, 2, 3],
    )
    non_letters = pa.array(
        [chr(code) for code in range(128) if not chr(code).isalpha()], vocabulary.type
    )
    suffix_ids = pc.index_in(
        pc.utf8_slice_codeunits(vocabulary, -1), non_letters
    ).fill_null(127)
    return case * 128 + suffix_ids.to_numpy()


def _compute_term_weight_lists(texts: pa.Array) -> list[pa.Array]:
    return [
        to_list_array(compute_term_weights(texts).ravel(), [NUM_TERMS] * len(texts))
    ]


def _l2_normalise_rows(matrix: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1)
