"""Test exact and fuzzy license matching."""

import pytest
from pyspark.errors import PySparkException

from lotline.llm.license_scan import scan_licenses
from lotline.llm.license_templates import BASE_PHRASES, LicenseTemplate
from lotline.llm.queries import document_licenses
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    TEXTS_SCHEMA,
    tokenize_normalized,
    prose,
    read_parquet_rows,
    with_conflicting_columns,
)
from tests.support import to_multiset, table


def expected_match_positions(doc_id, text):
    words = tokenize_normalized(text)
    phrases = [(template.label, template.text.split()) for template in BASE_PHRASES]
    matches = [
        (start, label)
        for label, phrase in phrases
        for start in range(len(words))
        if words[start : start + len(phrase)] == phrase
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    first = min(starts, default=None)
    last = max(starts, default=None)
    return doc_id, len(words), len(matches), first, last, labels


def test_base_phrase_positions_match_brute_force(spark, corpus, tmp_path):
    texts = [
        *(row["text"] for row in read_parquet_rows(corpus, "documents")),
        *EDGE_CASE_TEXTS,
        "CC-BY-NC cc by nc, cc_by_nc; cc by",
        "under the mit under the MIT License the mit license",
        "Apache License Version 20, éapache license version 2",
        f"{prose(1, 200_000)} Apache\nLicense (version 2.0)",
    ]
    rows = [*enumerate(texts), (len(texts) - 4, texts[-4])]
    with_conflicting_columns(table(spark, TEXTS_SCHEMA, rows)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    report = document_licenses(spark, str(tmp_path)).collect()

    assert to_multiset(row[:6] for row in report) == to_multiset(
        expected_match_positions(*row) for row in rows
    )
    for row in report:
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        assert (0.8 <= row.score <= 1) if row.labels else row.score == 0
        assert ("gpl-3" in row.labels) == (
            "License, version 3" in (texts[row.doc_id] or "")
        )


def test_adjacent_diagonals_merge_into_one_span(spark):
    # Synthetic license text.
    license_text = "anyone may copy this work and share it freely so long as this notice stays with it"
    templates = [LicenseTemplate("open", license_text, required="may")]
    texts = [
        f"Note: {license_text}",
        license_text.replace("this work", "this fine work"),
        license_text.replace("freely ", ""),
        license_text.replace("may", "must"),
        license_text.replace("and share", f"and {prose(1, 20)} share"),
        "anyone may copy this work",
    ]
    spans, _ = scan_licenses(
        table(spark, TEXTS_SCHEMA, [*enumerate(texts), (None, license_text)]), templates
    )
    assert to_multiset(spans.drop("template", "label")) == to_multiset(
        [(0, 1, 17, True, 1.0), (1, 0, 17, False, 17 / 18), (2, 0, 15, False, 16 / 17)]
    )


def test_distinguishes_related_licenses(spark):
    texts = [
        "the GNU General Public License, version 2",
        "the GNU Lesser General Public License, version 3",
        "the GNU Affero General Public License, version 3",
        "the Apache License, Version 1.1",
        "CC BY-NC 4.0",
    ]
    spans = scan_licenses(table(spark, TEXTS_SCHEMA, enumerate(texts))).spans.select(
        "doc_id", "label"
    )
    assert to_multiset(spans) == to_multiset(
        [(0, "gpl-2"), (1, "lgpl"), (2, "agpl-3"), (4, "cc-by-nc")]
    )


def test_empty_input_returns_no_spans(spark):
    assert scan_licenses(table(spark, TEXTS_SCHEMA, [])).spans.collect() == []


def test_rejects_template_shorter_than_kgram(spark):
    with pytest.raises(PySparkException, match="shorter than a k-gram"):
        scan_licenses(
            table(spark, TEXTS_SCHEMA, [(1, "mit license")]),
            [LicenseTemplate("mit", "MIT License")],
        )
