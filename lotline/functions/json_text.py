"""Strict parsing of JSON text."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType

from lotline.functions.text import ColumnOrName
from lotline.schemas import TEXT, struct

JSON_MAP_TYPE = MapType(TEXT, TEXT)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# A Unicode noncharacter, used as a sentinel because it should not occur in interchanged text.
_NUMBER_MARKER = "\ufdd0"
_FLOAT_HINT_PATTERN = r"[:,\[]\s*-?\d+[.eE]"
_BEFORE_FLOAT_PATTERN = r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"\d-]++|-?\d++(?![.eE]))*+)'
_FLOAT_PATTERN = r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?)(?=\s*[,\]}])"


def parse_json_object(
    text: ColumnOrName, schema: StructType | MapType = JSON_MAP_TYPE
) -> Column:
    """Parse a single JSON object using `schema`, returning null for any other input.

    A field declared as a string accepts any JSON value and returns that value as text.
    """
    # Spark ignores content after the first value, so wrap the input in both an object and an array.
    # Trailing content may be valid in one wrapper, but cannot leave both valid with a single entry.
    object_wrapped = F.concat(F.lit('[{"object":'), text, F.lit("}]"))
    array_wrapped = F.concat(F.lit("["), text, F.lit("]"))
    parsed = F.get(
        F.from_json(
            object_wrapped, ArrayType(struct(object=schema)), _STRICT_JSON_OPTIONS
        ),
        0,
    )["object"]
    closes_only_at_end = F.instr(text, "}") == F.length(text)
    return F.when(
        closes_only_at_end | (F.json_array_length(array_wrapped) == 1), parsed
    )


def quote_float_literals(text: ColumnOrName) -> Column:
    """Quote and mark float literals such as 1.50 and 1e3 so that parsing does not reformat them."""
    quoted = F.regexp_replace(
        text, _BEFORE_FLOAT_PATTERN + _FLOAT_PATTERN, f'$1"{_NUMBER_MARKER}$2"'
    )
    return F.coalesce(F.when(F.rlike(text, F.lit(_FLOAT_HINT_PATTERN)), quoted), text)


def as_written(value: Column) -> Column:
    """Undo `quote_float_literals` in a field that was parsed as a string."""
    restored = F.regexp_replace(
        value, f'^{_NUMBER_MARKER}|"{_NUMBER_MARKER}([^"]*)"', "$1"
    )
    return F.when(value.contains(_NUMBER_MARKER), restored).otherwise(value)
