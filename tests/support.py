"""Test helpers for comparing results and inspecting query plans."""

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from unittest import mock

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lotline.schemas import TABLES


def run_sql(county_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against a directory of input tables and return the result."""
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.read_parquet(f"{county_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(result_df: DataFrame, county_dir: str, sql: str) -> None:
    """Assert that column names, types and rows (with duplicates, in any order) match DuckDB's."""
    actual = result_df.toArrow()
    expected = run_sql(county_dir, sql)
    assert _columns(actual) == _columns(expected)
    assert to_multiset(actual) == to_multiset(expected)


def to_multiset(rows: DataFrame | pa.Table | Iterable[tuple]) -> Counter:
    """Convert rows to a multiset of tuples."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(*(column.to_pylist() for column in rows.columns))
    return Counter(tuple(map(_to_comparable, row)) for row in rows)


def table(spark: SparkSession, schema_ddl: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a small DataFrame via Arrow to avoid starting a Python worker."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan. After an action on `df`, this is the final adaptive (AQE) plan."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def recorded_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Record the physical plan of every DataFrame checkpointed or written within the block."""
    df_class, plans = type(spark.range(0)), []

    def with_plan_recording(method):
        def wrapper(df, *args):
            plans.append(get_physical_plan(df))
            return method(df, *args)

        return wrapper

    write = property(with_plan_recording(df_class.write.fget))
    with mock.patch.multiple(
        df_class, checkpoint=with_plan_recording(df_class.checkpoint), write=write
    ):
        yield plans


@contextmanager
def configured(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def compute_connected_components(memberships: Iterable[tuple]) -> dict:
    """Map each member to the smallest in its component, propagating labels until convergence."""
    memberships = list(memberships)
    labels = {member: member for member, _ in memberships}
    members_by_key = {}
    for member, key in memberships:
        if key is not None:
            members_by_key.setdefault(key, []).append(member)
    while True:
        previous_labels = dict(labels)
        for members in members_by_key.values():
            labels.update(
                dict.fromkeys(members, min(labels[member] for member in members))
            )
        if labels == previous_labels:
            return labels


def _columns(arrow_table: pa.Table) -> list[tuple[str, str]]:
    type_names = (
        re.sub(r"<\w+: (\w+).*", r"<\1>", str(dtype))
        for dtype in arrow_table.schema.types
    )
    return list(zip(arrow_table.column_names, type_names))


def _to_comparable(value):
    if isinstance(value, float):
        return "NaN" if math.isnan(value) else float(f"{value:.12g}")
    return tuple(value) if isinstance(value, list) else value
