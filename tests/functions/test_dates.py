"""Test that compact dates match `date_format`, which is only a fallback for unusual years."""

from pyspark.sql import functions as F

from lotline.functions.dates import format_compact_date


def make_date_range(spark, start_date, num_days):
    return spark.range(num_days).select(
        F.expr(f"date_add(DATE '{start_date}', int(id))").alias("day")
    )


def test_matches_date_format_at_four_digit_year_boundaries(spark):
    for start_date in ("0999-01-01", "2023-12-01", "9999-01-01"):
        days = make_date_range(spark, start_date, 800)
        assert (
            days.filter(
                format_compact_date("day") == F.date_format("day", "yyyyMMdd")
            ).count()
            == 800
        )


def test_typical_dates_skip_date_format_fallback(spark, monkeypatch):
    monkeypatch.setattr(F, "date_format", lambda *_: F.lit("formatted"))
    days = make_date_range(spark, "2024-02-29", 2)
    assert days.select(format_compact_date("day")).collect() == [
        ("20240229",),
        ("20240301",),
    ]
