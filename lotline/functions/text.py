"""Cleaning of hand-typed text.

The sources spell a missing value as null, '' or any amount of white space. Real text is never
taken for missing, not even the surnames 'nan' and 'Null'.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Unicode white space and the separators U+001C to U+001F.
_WHITESPACE_CHARS = r"\t-\r\x1c-\x1f\x85\p{Z}"
WHITESPACE_PATTERN = f"[{_WHITESPACE_CHARS}]+"
_TRIMMED_TEXT_PATTERN = f"(?s)[^{_WHITESPACE_CHARS}](?:.*[^{_WHITESPACE_CHARS}])?"


def strip(value: ColumnOrName) -> Column:
    """Remove surrounding white space of every kind; `trim` alone removes only spaces."""
    return F.regexp_extract(value, _TRIMMED_TEXT_PATTERN, 0)


def blank_to_null(value: ColumnOrName) -> Column:
    """The stripped value, or null if nothing is left."""
    return F.nullif(strip(value), F.lit(""))


def is_blank(value: ColumnOrName) -> Column:
    """True for null, '' and white space."""
    return F.coalesce(strip(value) == "", F.lit(True))


def normalise_text(value: ColumnOrName) -> Column:
    """The form in which text is compared: upper case, single spaces, null if blank."""
    return F.upper(
        F.nullif(F.trim(F.regexp_replace(value, WHITESPACE_PATTERN, " ")), F.lit(""))
    )


def concat_nonblank(*pieces: ColumnOrName) -> Column:
    """Join the stripped, nonblank pieces with single spaces; no pieces give ''."""
    return F.concat_ws(" ", *map(blank_to_null, pieces))


def is_full_match(value: ColumnOrName, pattern: str) -> Column:
    """Whether the whole value fits `pattern`; false for null."""
    return F.coalesce(F.rlike(value, F.lit(rf"\A(?:{pattern})\z")), F.lit(False))


def coalesce_to_space(value: ColumnOrName) -> Column:
    """The value, or the single space that stands for missing text in the extract."""
    return F.coalesce(value, F.lit(" "))


def bounded_edit_distance(left: Column, right: Column, most: int) -> Column:
    """The edit distance in code points, or -1 if it is above `most`."""
    return F.when(left == right, 0).otherwise(F.levenshtein(left, right, most))


def extract_designators(value: ColumnOrName) -> Column:
    """The numbers, Roman numerals and lone letters of upper-case text, such as the II of FUND II.

    Names that differ in these differ on purpose, however alike they look.
    """
    return F.regexp_extract_all(
        value, F.lit(r"\p{N}+|(?<!\S)(?:[IVX]+|\p{L})(?!\S)"), 0
    )


def extract_trigrams(value: ColumnOrName) -> Column:
    """The distinct runs of three code points, spaces included."""
    return F.array_distinct(F.regexp_extract_all(value, F.lit(r"(?s)(?=(...))."), 1))
