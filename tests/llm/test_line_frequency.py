"""Test text quality metrics and per-host boilerplate removal."""

from collections import Counter

from lotline.llm.line_frequency import (
    BoilerplateThresholds,
    clean_documents,
    evaluate_documents,
)
from lotline.llm.queries import quality_verdicts
from lotline.llm.sql import QUALITY_VERDICTS
from lotline.operators import lookups
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    prose,
    split_on_whitespace,
    with_conflicting_columns,
)
from tests.support import to_multiset, table

DOCS_SCHEMA = "doc_id long, text string, source string"


def expected_text_metrics(text):
    words = split_on_whitespace(text)
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(8)
    }
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    )


def test_corpus_verdicts_match_reference_sql(spark, corpus):
    assert_matches_sql(
        quality_verdicts(spark, corpus), corpus, "documents", QUALITY_VERDICTS
    )


def test_computes_per_row_metrics_for_edge_case_long_and_duplicate_rows(spark):
    repeated_phrase = prose(1, 15)
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 9,
        "a\n\na\na \n \n \n<a> #1 & $2",
        f"{repeated_phrase} {prose(2, 70)} {repeated_phrase}",
        f"{repeated_phrase} {prose(2, 69)} {repeated_phrase}",
        prose(3, 19),
        prose(3, 20),
        prose(4, 400_000) + " " + prose(4, 9),
    ]
    rows = [(doc_id, text, None) for doc_id, text in enumerate(texts)]
    rows += [(3, "one", None), (None, "x", "h")]
    verdicts = evaluate_documents(
        with_conflicting_columns(table(spark, DOCS_SCHEMA, rows))
    ).collect()
    assert to_multiset(row[:7] for row in verdicts) == to_multiset(
        (doc_id, *expected_text_metrics(text)) for doc_id, text, _ in rows
    )
    assert all(row.kept != row.base_failed for row in verdicts)


def test_removes_boilerplate_only_from_hosts_where_it_is_frequent(spark, monkeypatch):
    monkeypatch.setattr(lookups, "BROADCAST_BYTES", 0)
    boilerplate = prose("notice", 30)
    bodies = {i: prose(i, 40) for i in range(12)}
    large_host_rows = [
        (i, f"PAGE {i}:  {boilerplate}\n{bodies[i]}\n---", "busy") for i in range(6)
    ]
    small_host_rows = [
        (i, f"page 1 {boilerplate}\n{bodies[i]}", "quiet") for i in range(6, 11)
    ]
    duplicates = [(20 + i, bodies[11], "busy") for i in range(10)]
    short_body_row = (40, f"Page 7 {boilerplate}\n{prose(40, 10)}", "busy")
    docs = with_conflicting_columns(
        table(
            spark,
            DOCS_SCHEMA,
            [
                *large_host_rows,
                large_host_rows[0],
                *small_host_rows,
                *duplicates,
                short_body_row,
            ],
        )
    )

    cleaned = clean_documents(docs)
    stripped = [(i, f"{bodies[i]}\n---", "busy") for i in [0, *range(6)]]
    assert cleaned.columns == docs.columns
    assert to_multiset(row[:3] for row in cleaned.collect()) == to_multiset(
        [*stripped, *small_host_rows, *duplicates]
    )


def test_host_share_threshold_applies_unless_max_documents_is_exceeded(spark):
    rows = [
        (i, f"{'menu' if i < 8 else ''}\n{prose(i, 30)}", "host") for i in range(100)
    ]
    docs = table(spark, DOCS_SCHEMA, rows)

    def count_trimmed_docs(thresholds):
        return (
            evaluate_documents(docs, limits=thresholds)
            .filter("n_removed_words > 0")
            .count()
        )

    assert count_trimmed_docs(BoilerplateThresholds(host_share=0.1)) == 0
    assert (
        count_trimmed_docs(BoilerplateThresholds(host_share=0.1, max_documents=7)) == 8
    )


def test_empty_input_returns_no_verdicts(spark):
    assert evaluate_documents(table(spark, DOCS_SCHEMA, [])).collect() == []
