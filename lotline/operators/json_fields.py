"""Field discovery for JSON documents with an unknown schema."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotline.functions.json_text import parse_json_object
from lotline.operators.tables import union_all
from lotline.scratch import checkpoint

_JSON_STRING = r'"((?:[^"\\]++|\\.)*+)"'
_STRING_MARKER = "'"
_JSON_TYPE_BY_FIRST_CHAR = {
    _STRING_MARKER: "string",
    "{": "object",
    "[": "array",
    "t": "boolean",
    "f": "boolean",
}


def flatten_json_fields(
    documents: DataFrame, key: str, json_col: str, with_values: bool = False
) -> DataFrame:
    """Flatten JSON objects to one row per field: `key`, `field_path` and `json_kind`.

    Nested objects are flattened level by level, to any depth, into dot-separated paths. Arrays are
    not exploded. Duplicate keys keep their last value. Non-object documents produce no rows.
    `with_values` adds a `value` that is equal for equal values of the same type, or null for null.
    """
    # "12" and 12 are identical once parsed as text, so prefix each string's content with a marker.
    marked_json = F.regexp_replace(json_col, _JSON_STRING, f'"{_STRING_MARKER}$1"')
    objects = documents.select(
        key, F.lit(None).cast("string").alias("field_path"), marked_json.alias("nested")
    )
    is_object = F.col("json_kind") == "object"
    levels = []
    while not levels or not objects.isEmpty():
        fields = checkpoint(
            _explode_objects(objects, key).drop(*([] if with_values else ["value"]))
        )
        levels.append(fields.filter(~is_object).drop("nested"))
        objects = fields.filter(is_object)
    return union_all(levels)


def _explode_objects(objects: DataFrame, key: str) -> DataFrame:
    """Explode each object in `nested` by one level. Only child objects get a new `nested` value."""
    field_names = F.map_keys("members")
    has_duplicates = F.size(F.array_distinct(field_names)) < F.size(field_names)
    exploded = (
        objects.withColumn("members", F.explode(F.array(parse_json_object("nested"))))
        .withColumn("names", F.when(has_duplicates, F.reverse(field_names)))
        .select(
            key,
            "field_path",
            "names",
            F.posexplode("members").alias("place", "name", "value"),
        )
    )
    last_position = F.size("names") - F.array_position("names", F.col("name"))
    json_type = _infer_json_type(F.col("value"))
    return exploded.filter(
        F.col("names").isNull() | (F.col("place") == last_position)
    ).select(
        key,
        F.concat_ws(".", "field_path", F.substr("name", F.lit(2))).alias("field_path"),
        json_type.alias("json_kind"),
        "value",
        F.when(json_type == "object", F.col("value")).alias("nested"),
    )


def _infer_json_type(value: Column) -> Column:
    json_type = F.when(value.isNull(), "null")
    for first_char, type_name in _JSON_TYPE_BY_FIRST_CHAR.items():
        json_type = json_type.when(value.startswith(first_char), type_name)
    return json_type.otherwise("number")
