"""Formatting and parsing of tax accounts, account ids and tax-map keys."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from lotline.functions.text import (
    WHITESPACE_PATTERN,
    ColumnOrName,
    is_full_match,
    strip,
)

TAX_ACCOUNT_LENGTH = 12

# Account ids are 'TRN' plus a serial number; legacy parcel-based ids are 'TR' plus a parcel id.
ACCOUNT_PREFIX = "TRN"
PARCEL_ACCOUNT_PREFIX = "TR"


def pad_account(account: ColumnOrName) -> Column:
    """Prepend a single zero to a tax account whose length is not `TAX_ACCOUNT_LENGTH`.

    The downstream application expects exactly this format, so very short values are not padded
    to full length and long values are not truncated.
    """
    padding = F.when(F.length(account) == TAX_ACCOUNT_LENGTH, "").otherwise("0")
    return F.concat(padding, account)


def prefixed_key(prefix: str, number: Column) -> Column:
    """Concatenate `prefix` with `number` formatted as a decimal string."""
    return F.concat(F.lit(prefix), number.cast("string"))


def account_number(account_id: ColumnOrName, prefix: str = ACCOUNT_PREFIX) -> Column:
    """Parse the serial number from an id such as 'TRN007', 'TRN7 ' or '7'; null if malformed."""
    digits = strip(F.replace(account_id, F.lit(prefix)))
    return F.when(is_full_match(digits, "[0-9]{1,18}"), digits.try_cast("long"))


def normalise_print_key(print_key: ColumnOrName) -> Column:
    """A tax-map key without its formatting: ' 012.00-01-07.0a' gives '12.0-1-7.0A'."""
    compact_key = F.upper(F.regexp_replace(print_key, WHITESPACE_PATTERN, ""))
    return F.nullif(
        F.regexp_replace(compact_key, r"(?<![0-9])0+(?=[0-9])", ""), F.lit("")
    )
