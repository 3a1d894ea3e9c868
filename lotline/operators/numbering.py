"""Assign consecutive row numbers without moving a whole table or group to a single task."""

import re
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotline.functions.text import ColumnOrName
from lotline.operators.joins import with_group_aggregates
from lotline.scratch import checkpoint

# Limit the number of sorted runs, since one small row per run is collected and broadcast.
MAX_RUNS = 1_000_000


def number_presorted_rows(df: DataFrame, run: Column, output_col: str) -> DataFrame:
    """Add 1-based row numbers to data already sorted within runs, such as partitions or files.

    `run` gives the name of each row's run. Runs are ordered by a natural sort of their names. Rows
    are numbered within each run and offset by the size of the preceding runs, so no row is
    shuffled. The input is checkpointed first so that counting and numbering see the same runs,
    even if executors fail.
    """
    with_ids = checkpoint(
        df.withColumns({"_run": run, "_serial": F.monotonically_increasing_id()})
    )
    run_stats = with_ids.groupBy("_run").agg(F.min("_serial"), F.count("*"))
    runs = sorted(
        run_stats.limit(MAX_RUNS + 1).collect(),
        key=lambda row: _natural_sort_key(row[0]),
    )
    if len(runs) > MAX_RUNS:
        raise ValueError(
            f"cannot number rows that lie in over {MAX_RUNS} partitions or files"
        )

    offsets, next_number = {}, 1
    for run_name, first_id, row_count in runs:
        offsets[run_name] = next_number - first_id
        next_number += row_count
    offsets_df = df.sparkSession.createDataFrame(
        pa.table(
            [
                pa.array(list(offsets), pa.string()),
                pa.array(list(offsets.values()), pa.int64()),
            ],
            names=["_run", "_shift"],
        )
    )
    row_number = (F.col("_serial") + F.col("_shift")).alias(output_col)
    return with_ids.join(F.broadcast(offsets_df), "_run").select(
        *df.columns, row_number
    )


def _natural_sort_key(name: str) -> tuple[str, str]:
    return re.sub("[0-9]+", lambda digits: digits[0].zfill(20), name), name


def with_row_number(
    df: DataFrame, order_by: Sequence[ColumnOrName], output_col: str
) -> DataFrame:
    """Add consecutive 1-based row numbers, ordered by `order_by`."""
    return number_presorted_rows(
        df.orderBy(*order_by), F.spark_partition_id().cast("string"), output_col
    )


def with_row_number_in_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    output_col: str,
    size_col: str,
) -> DataFrame:
    """Add a 1-based row number within each group, and the group's size.

    Rows are range-partitioned on both `keys` and `order_by`, so a hot key is spread over as many
    tasks as needed. Keys must not be null.
    """
    numbered = with_row_number(df, [*keys, *order_by], output_col)
    with_stats = with_group_aggregates(
        numbered, keys, _start=F.min(output_col), **{size_col: F.count("*")}
    )
    return with_stats.select(
        *df.columns,
        (F.col(output_col) - F.col("_start") + 1).alias(output_col),
        size_col,
    )
