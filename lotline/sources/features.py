"""Decode GeoJSON address features into flat columns.

Properties are read as strings, because the feed may send the same field as a number or a string.
Missing keys, JSON nulls and properties that are not a JSON object all decode to null.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, VariantType

from lotline.functions.json_text import (
    as_written,
    parse_json_object,
    quote_float_literals,
)
from lotline.schemas import DOUBLE, GEOMETRY, LONG, TEXT, struct, text

# Maps the feed's address properties to column names. A plain `suffix` would collide with the
# tax-map suffix of a parcel.
ADDRESS_PROPERTIES = {
    "MCDNAME": "mcdname",
    "PRINTKEY": "print_key",
    "ST_NUMBER": "st_number",
    "ST_NAME": "st_name",
    "SUFFIX": "st_suffix",
    "ZIPCODE": "zipcode",
}
ADDRESS_COLUMNS = list(ADDRESS_PROPERTIES.values())

POINT_SCHEMA = struct(
    feed_seq=LONG, id=LONG, **text(*ADDRESS_COLUMNS), longitude=DOUBLE, latitude=DOUBLE
)

_PAGE_GEOMETRY_SCHEMA = struct(features=ArrayType(struct(id=LONG, geometry=GEOMETRY)))
_PAGE_PROPERTIES_SCHEMA = struct(features=ArrayType(struct(properties=TEXT)))


def explode_pages(pages: DataFrame) -> DataFrame:
    """Explode pages (`page_offset`, `body`) into one row per feature, numbered by `feed_seq`."""
    features = F.arrays_zip(
        F.from_json("body", _PAGE_GEOMETRY_SCHEMA)["features"].alias("located"),
        F.from_json(quote_float_literals("body"), _PAGE_PROPERTIES_SCHEMA)[
            "features"
        ].alias("described"),
    )
    return pages.select(
        "page_offset", F.posexplode(features).alias("place", "feature")
    ).select(
        "page_offset",
        (F.col("page_offset") + F.col("place") + 1).alias("feed_seq"),
        "feature.located.*",
        as_written(F.col("feature.described.properties")).alias("properties"),
    )


def decode_points(features: DataFrame) -> DataFrame:
    """Flatten `properties` and `geometry` into the address columns, `longitude` and `latitude`."""
    other_cols = [
        name for name in features.columns if name not in ("geometry", "properties")
    ]
    return _parse_properties(features).select(
        *other_cols, *_address_columns(), *_coordinate_columns()
    )


def decode_all_properties(features: DataFrame) -> DataFrame:
    """Decode features like `decode_points`, including every known feed property."""
    survey_schema = struct(NOTE=TEXT, TAGS=ArrayType(TEXT))
    parsed_df = _parse_properties(
        features, OBJECTID=VariantType(), UNIT=TEXT, SURVEY=survey_schema
    )
    # Only JSON integers are valid object ids; a variant distinguishes 12 from "12" and 12.0.
    is_integer = F.schema_of_variant("parsed.OBJECTID") == "BIGINT"
    objectid = F.when(is_integer, F.try_variant_get("parsed.OBJECTID", "$", "bigint"))
    return parsed_df.select(
        "feed_seq",
        "id",
        objectid.alias("objectid"),
        *_address_columns(),
        as_written(F.col("parsed.UNIT")).alias("unit"),
        as_written(F.col("parsed.SURVEY.NOTE")).alias("survey_note"),
        F.transform("parsed.SURVEY.TAGS", as_written).alias("survey_tags"),
        F.col("geometry.type").alias("geometry_type"),
        *_coordinate_columns(),
    )


def filter_by_municipality(points: DataFrame, municipality: str | None) -> DataFrame:
    """Filter points by exact municipality name, or return all points if it is None."""
    return (
        points
        if municipality is None
        else points.filter(F.col("mcdname") == municipality)
    )


def _parse_properties(features: DataFrame, **extra_fields: DataType) -> DataFrame:
    schema = struct(**text(*ADDRESS_PROPERTIES), **extra_fields)
    parsed = parse_json_object(quote_float_literals("properties"), schema)
    # Predicate pushdown through a plain projection would reparse the JSON for every filter
    # condition. Wrapping it in a generator (explode) ensures it is parsed exactly once.
    return features.withColumn("parsed", F.explode(F.array(parsed)))


def _address_columns() -> list[Column]:
    parsed = F.col("parsed")
    return [
        as_written(parsed[key]).alias(name) for key, name in ADDRESS_PROPERTIES.items()
    ]


def _coordinate_columns() -> list[Column]:
    return [
        F.get("geometry.coordinates", 0).alias("longitude"),
        F.get("geometry.coordinates", 1).alias("latitude"),
    ]
