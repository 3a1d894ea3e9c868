"""Date formatting for the exports."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from lotline.functions.text import ColumnOrName


def format_compact_date(value: ColumnOrName) -> Column:
    """Format a date or local timestamp as yyyyMMdd, preserving nulls."""
    date_col = F.to_date(value)
    # Arithmetic is much cheaper than date_format, which is only needed for non-four-digit years.
    date_int = (
        F.year(date_col) * 10_000 + F.month(date_col) * 100 + F.dayofmonth(date_col)
    )
    has_four_digit_year = F.year(date_col).between(1_000, 9_999)
    return F.when(has_four_digit_year, date_int.cast("string")).otherwise(
        F.date_format(date_col, "yyyyMMdd")
    )


def format_run_date(run_date: date) -> str:
    """Format the run date for use in an import name, e.g. '7-1-2024'."""
    return f"{run_date.month}-{run_date.day}-{run_date.year}"
