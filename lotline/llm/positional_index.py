"""A positional inverted index over a corpus, with phrase and proximity search.

The index is partitioned by document, as in search engines: every input split becomes a Parquet
segment of postings sorted by term. Building it needs no shuffle, and even the most frequent word's
posting list is distributed across all segments. Only DataFrame functions are used.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotline.llm.corpus import tokenize_words
from lotline.operators.joins import splittable_join
from lotline.operators.lookups import Lookup, lookup_join
from lotline.scratch import new_scratch_path, spool

_POSTINGS_SCHEMA = "term long, doc_id long, position int"

# Words are never empty, so the empty term can mark the end of each document.
_END_MARKER = ""

_MATCH_KEYS = ["doc_id", "phrase_id", "start"]


class PositionalIndex:
    """The stored `postings` of a corpus: `term` (a word's 64-bit hash), `doc_id` and `position`."""

    def __init__(self, spark: SparkSession, path: str):
        self.postings = spark.read.schema(_POSTINGS_SCHEMA).parquet(path)

    @classmethod
    def build(cls, docs: DataFrame, path: str | None = None) -> "PositionalIndex":
        """Index the `text` column into a new directory, by default a scratch path.

        Text is split with `tokenize_words`; null text has no words. Rows with a null `doc_id` are
        dropped. Rows that share an id are merged into one document, so a position can hold a word
        from each of them.
        """
        spark = docs.sparkSession
        path = path or new_scratch_path(spark, "postings")
        words = F.concat(tokenize_words("text"), F.array(F.lit(_END_MARKER)))
        (
            docs.filter(F.col("doc_id").isNotNull())
            .select("doc_id", F.posexplode(words).alias("position", "word"))
            .select(
                F.xxhash64("word").alias("term"),
                F.col("doc_id").cast("long"),
                "position",
            )
            .sortWithinPartitions("term")
            .write.parquet(path)
        )
        return cls(spark, path)

    def lengths(self) -> DataFrame:
        """Return the word count (`n_words`) of every indexed `doc_id`."""
        end_markers = self.postings.filter(
            F.col("term") == F.xxhash64(F.lit(_END_MARKER))
        )
        return end_markers.groupBy("doc_id").agg(
            F.max("position").cast("long").alias("n_words")
        )

    def search(self, phrases: DataFrame, slop: int = 0) -> DataFrame:
        """Find all exact and proximity matches of each phrase.

        `phrases` has one row per `phrase_id` with its `words`. A phrase's rarest word anchors its
        `start`; the phrase matches if every other word is within `slop` positions of its expected
        position. Returns `doc_id`, `phrase_id`, `start`, the phrase's `length`, and `distance`:
        the maximum displacement of any word, which is 0 for an exact match.

        The posting lists of the two rarest words are intersected first, so the long lists of
        frequent words are needed only for the few remaining candidate documents.
        """
        ranked_phrases = Lookup(self._rarest_first(phrases))
        candidates, _ = spool(self._intersect_rarest(ranked_phrases.rows, slop))
        expected_postings = (
            ranked_phrases.joined_to(candidates, ["phrase_id"])
            .select(*_MATCH_KEYS, F.size("terms").alias("length"), F.inline("terms"))
            .select("*", _explode_shifts(slop))
            .withColumn("position", F.col("start") + F.col("offset") + F.col("shift"))
        )
        candidate_postings = lookup_join(
            self.postings, candidates.select("doc_id").distinct(), ["doc_id"]
        )
        return (
            expected_postings.join(
                candidate_postings, ["doc_id", "position", "term"], "left_semi"
            )
            .groupBy(*_MATCH_KEYS, "length", "offset")
            .agg(F.min(F.abs("shift")).alias("distance"))
            .groupBy(*_MATCH_KEYS, "length")
            .agg(F.max("distance").alias("distance"), F.count("*").alias("found"))
            .filter(F.col("found") == F.col("length"))
            .drop("found")
        )

    def _rarest_first(self, phrases: DataFrame) -> DataFrame:
        """Sort each phrase's `terms` by corpus frequency, dropping phrases with unindexed terms."""
        terms = phrases.select(
            "phrase_id", F.posexplode("words").alias("offset", "word")
        ).select("phrase_id", "offset", F.xxhash64("word").alias("term"))
        term_postings = lookup_join(
            self.postings, terms.select("term").distinct(), ["term"]
        )
        entry = F.struct(
            F.coalesce("count", F.lit(0)).alias("frequency"), "offset", "term"
        )
        return (
            splittable_join(
                terms, term_postings.groupBy("term").count(), ["term"], "left"
            )
            .groupBy("phrase_id")
            .agg(F.sort_array(F.collect_list(entry)).alias("terms"))
            .filter(F.col("terms")[0]["frequency"] > 0)
        )

    def _intersect_rarest(self, ranked_phrases: DataFrame, slop: int) -> DataFrame:
        """Find candidates where a phrase's two rarest words have the expected gap, within `slop`.

        Overlapping phrases usually share their two rarest words, so each `pair` is intersected once.
        """
        first, second = (
            F.col("terms")[F.least(F.lit(i), F.size("terms") - 1)] for i in (0, 1)
        )
        probes = ranked_phrases.select(
            "phrase_id",
            first["offset"].alias("offset"),
            first["term"].alias("term"),
            second["term"].alias("partner"),
            (second["offset"] - first["offset"]).alias("gap"),
        ).withColumn("pair", F.xxhash64("term", "partner", "gap"))
        pairs = probes.drop("phrase_id", "offset").distinct()
        expected_postings = (
            lookup_join(self.postings, pairs, ["term"])
            .select("*", _explode_shifts(slop))
            .select(
                "doc_id",
                "pair",
                F.col("position").alias("anchor"),
                (F.col("position") + F.col("gap") + F.col("shift")).alias("position"),
                F.col("partner").alias("term"),
            )
        )
        partner_terms = probes.select(F.col("partner").alias("term")).distinct()
        partner_postings = lookup_join(self.postings, partner_terms, ["term"])
        pair_matches = expected_postings.join(
            partner_postings, ["doc_id", "position", "term"], "left_semi"
        )
        anchors = pair_matches.select("doc_id", "pair", "anchor").distinct()
        candidates = lookup_join(
            anchors, probes.select("pair", "phrase_id", "offset"), ["pair"]
        )
        return candidates.withColumn("start", F.col("anchor") - F.col("offset")).select(
            *_MATCH_KEYS
        )


def _explode_shifts(slop: int) -> Column:
    if slop < 0:
        raise ValueError("slop must not be negative")
    return F.explode(F.sequence(F.lit(-slop), F.lit(slop))).alias("shift")
