"""Test that text cleaning matches Python's built-in string methods."""

import sys

from hypothesis import given, settings
from hypothesis import strategies as st

from lotline.functions.text import (
    blank_to_null,
    is_blank,
    is_full_match,
    strip,
    normalise_text,
    extract_trigrams,
)
from tests.support import table

CHARACTERS = [
    chr(code) for code in range(sys.maxunicode + 1) if not 0xD800 <= code < 0xE000
]
WHITE_SPACE = "".join(filter(str.isspace, CHARACTERS))
TEXTS = st.text(WHITE_SPACE + "aZ0éß青🏠\u200b", max_size=8)


def test_is_blank_matches_unicode_whitespace(spark):
    blank_df = table(spark, "text string", zip(CHARACTERS)).filter(is_blank("text"))
    assert "".join(sorted(text for (text,) in blank_df.collect())) == WHITE_SPACE


def test_strip_handles_very_long_text(spark):
    text = "a🏠" * 200_000 + " " * 400_000 + "🏠"
    df = table(spark, "text string", [(f"\t{text}" + "\n" * 400_000,)])
    assert df.select(strip("text")).first()[0] == text


@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(TEXTS, min_size=60, max_size=80))
def test_cleaning_matches_python(spark, texts):
    df = table(spark, "text string", [(text,) for text in texts])
    cleaned = df.select(
        "text",
        strip("text"),
        normalise_text("text"),
        is_blank("text"),
        extract_trigrams("text"),
    )
    for text, stripped, normalised, blank, trigrams in cleaned.collect():
        assert stripped == text.strip()
        assert normalised == (" ".join(text.split()).upper() or None)
        assert blank == (not text.strip())
        assert sorted(trigrams) == sorted(
            {text[i : i + 3] for i in range(len(text) - 2)}
        )


def test_blank_to_null_preserves_null_like_strings(spark):
    df = table(spark, "text string", [("nan",), (" Null ",), ("\t",), (None,)])
    assert df.select(blank_to_null("text")).collect() == [
        ("nan",),
        ("Null",),
        (None,),
        (None,),
    ]


def test_is_full_match_rejects_partial_matches(spark):
    df = table(spark, "text string", [("12",), ("12\n",), ("x12",), (None,)])
    assert [
        matched for (matched,) in df.select(is_full_match("text", "[0-9]+")).collect()
    ] == [1, 0, 0, 0]
