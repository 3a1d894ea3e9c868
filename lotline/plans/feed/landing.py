"""Copy the live sources, unchanged, into the landing directory that all other jobs read."""

from collections import defaultdict
from functools import partial, reduce
from itertools import chain
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotline.operators.json_fields import flatten_json_fields
from lotline.operators.tables import union_all
from lotline.parallel import run_concurrently
from lotline.plans.feed.pull import check_pages
from lotline.schemas import ADDRESS_FEATURE, ROLL_TABLES
from lotline.scratch import spool
from lotline.sources.features import explode_pages
from lotline.sources.paged_feed import Feed
from lotline.sources.tables import Roll, read_table
from lotline.sources.versions import VersionedFolder

FEATURES_TABLE = "address_feature"

_FEATURE_FIELDS = ["id", "geometry.type", "geometry.coordinates"]
_FIELD_KEY = ["table_name", "field_path"]
_COMPARISON_TYPES = {
    "int": "bigint",
    "bigint": "bigint",
    "timestamp_ntz": "timestamp_ntz",
}

# A task holds the distinct values of every column it reads. To limit memory use, integer and string
# columns share a scan only in tables up to this wide, and high-cardinality timestamps never do.
_NARROW_COLUMNS = 8
_BATCHED_TYPES = ("bigint", "string")


def land_sources(spark: SparkSession, feed: Feed, roll: Roll, root: str) -> str:
    """Publish the ten roll tables and the full feed under `root` and return their directory.

    Features retain their feed order and all properties, including undeclared ones. No version is
    published if the row count differs from the feed's reported count or any other step fails.
    """

    def write_version(version_dir: str) -> None:
        def copy_table(table_name: str) -> None:
            roll.table(table_name).write.parquet(f"{version_dir}/{table_name}.parquet")

        expected_count = feed.count(spark, None)
        features, _ = spool(explode_pages(feed.pages(spark, None, expected_count)))
        check_pages(features, feed.page_size, expected_count)
        features.select(*ADDRESS_FEATURE.names).write.parquet(
            f"{version_dir}/{FEATURES_TABLE}.parquet"
        )
        run_concurrently(
            spark, *(partial(copy_table, name) for name in ROLL_TABLES), at_once=2
        )

    return VersionedFolder(spark, root).replace(write_version)


def profile_landed_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute row, non-null and distinct counts for each field of each landed table.

    Feed fields include every observed property; 12 and "12" count as distinct values.
    """
    declared_fields = {name: schema.names for name, schema in ROLL_TABLES.items()}
    declared_fields[FEATURES_TABLE] = _FEATURE_FIELDS
    tables = {name: read_table(spark, data_dir, name) for name in declared_fields}
    fields = [[name, path] for name, paths in declared_fields.items() for path in paths]
    field_lookup = spark.range(1).select(F.posexplode(F.lit(fields)))
    field_lookup = field_lookup.selectExpr("pos", "col[0]", "col[1]").toDF(
        "field", *_FIELD_KEY
    )
    # Left join so that the columns of empty tables still appear in the profile.
    column_stats = field_lookup.join(
        union_all(map(_aggregate_field_counts, _unpivot_tables(tables, fields))),
        "field",
        "left",
    )

    properties = flatten_json_fields(
        tables[FEATURES_TABLE], "feed_seq", "properties", with_values=True
    )
    property_stats = _aggregate_field_counts(
        properties.select(F.col("field_path").alias("field"), "value")
    ).withColumns(
        {
            "table_name": F.lit(FEATURES_TABLE),
            "field_path": F.concat(F.lit("properties."), "field"),
            # Missing properties produce no flattened rows, so use the source table's row count.
            "row_count": F.lit(tables[FEATURES_TABLE].count()),
        }
    )
    return (
        union_all(stats.drop("field") for stats in (column_stats, property_stats))
        .select(*_FIELD_KEY, "row_count", "filled", "distinct_values")
        .fillna(0)
    )


def _unpivot_tables(
    tables: dict[str, DataFrame], fields: list[list[str]]
) -> list[DataFrame]:
    """Unpivot to one row per cell, including nulls, with the value in a column named for its type.

    The output is large, so fields are identified by their index in `fields` rather than by name,
    and integers and timestamps are not cast to strings. Types that are scanned together share a
    DataFrame, in which each row's unused value column is null.
    """
    cells_by_type_group = defaultdict(lambda: defaultdict(list))
    for field_index, (name, path) in enumerate(fields):
        [(_, dtype)] = tables[name].select(path).dtypes
        dtype = _COMPARISON_TYPES.get(dtype, "string")
        is_narrow = len(tables[name].columns) <= _NARROW_COLUMNS
        types = _BATCHED_TYPES if is_narrow and dtype in _BATCHED_TYPES else (dtype,)
        values = (
            (F.col(path) if target_type == dtype else F.lit(None)).cast(target_type)
            for target_type in types
        )
        cells_by_type_group[types][name].append([F.lit(field_index), *values])

    def unpivot_table(
        name: str, cells: list[list[Column]], types: tuple[str, ...]
    ) -> DataFrame:
        return (
            tables[name]
            .select(F.stack(F.lit(len(cells)), *chain(*cells)))
            .toDF("field", *types)
        )

    return [
        union_all(
            unpivot_table(name, cells, types) for name, cells in cells_by_table.items()
        )
        for types, cells_by_table in cells_by_type_group.items()
    ]


def _aggregate_field_counts(cells: DataFrame) -> DataFrame:
    """Count total, non-null and distinct values per `field`."""
    value_columns = cells.drop("field").columns
    has_value = reduce(or_, (F.col(name).isNotNull() for name in value_columns))
    value_counts = cells.groupBy(*value_columns, "field").agg(
        F.count("*").alias("uses")
    )
    return value_counts.groupBy("field").agg(
        F.sum("uses").alias("row_count"),
        F.sum(F.when(has_value, F.col("uses"))).alias("filled"),
        F.count_if(has_value).alias("distinct_values"),
    )
