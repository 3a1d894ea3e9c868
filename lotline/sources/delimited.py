"""Read and write CSV and TSV files with a header row.

Fields are quoted only where needed and embedded quotes are doubled. Padding, backslashes, line
breaks and leading zeros are preserved. The only loss is that '' and null are both written as an
empty field.
"""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lotline.operators.numbering import number_presorted_rows
from lotline.sources.versions import VersionedFolder

COMMA = ","
TAB = "\t"

# Cap the rows per file, because a multiline file is not splittable and is read by a single task.
ROWS_PER_FILE = 200_000

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_delimited(
    df: DataFrame,
    path: str,
    sep: str = COMMA,
    headers: Mapping[str, str] | None = None,
    partition_by: Mapping[str, Column] | None = None,
) -> None:
    """Write `df` to a new directory, with a header and at most `ROWS_PER_FILE` rows per file.

    `headers` renames columns for downstream consumers. `partition_by` partitions the output by
    named expressions, so all original columns remain in the files.
    """
    partition_by = dict(partition_by or {})
    (
        df.withColumns(partition_by)
        .withColumnsRenamed(dict(headers or {}))
        .write.partitionBy(*partition_by)
        .options(
            **_CSV_OPTIONS,
            sep=sep,
            emptyValue="",
            extension="tsv" if sep == TAB else "csv",
        )
        .option("maxRecordsPerFile", ROWS_PER_FILE)
        .csv(path)
    )


def publish_delimited(
    df: DataFrame,
    root: str,
    sep: str = COMMA,
    headers: Mapping[str, str] | None = None,
    partition_by: Mapping[str, Column] | None = None,
) -> str:
    """Publish `df` as the new version of `root` and return its data directory."""
    output = VersionedFolder(df.sparkSession, root)
    return output.replace(
        lambda path: write_delimited(df, path, sep, headers, partition_by)
    )


def read_delimited(
    spark: SparkSession, path: str, schema: StructType, sep: str = COMMA, **options: Any
) -> DataFrame:
    """Read a file or directory, failing on any header or value that does not match `schema`.

    Fields may contain line breaks, so files are not splittable and parallelism is per file.
    `options` are passed to Spark's reader: use `multiLine=False` to split a large file that has one
    record per line.
    """
    defaults = {
        "sep": sep,
        "multiLine": True,
        "enforceSchema": False,
        "mode": "FAILFAST",
    }
    return (
        spark.read.schema(schema).options(**_CSV_OPTIONS | defaults | options).csv(path)
    )


def read_in_line_order(
    spark: SparkSession,
    path: str,
    schema: StructType,
    sep: str = TAB,
    columns: Sequence[str] | None = None,
    **options: Any,
) -> DataFrame:
    """Read like `read_delimited`, adding a consecutive, 1-based record number as `line_no`.

    Files are taken in natural sort order: 'part-9' comes before 'part-10'. Numbering materializes
    the rows, so pass `columns` if only some are needed.
    """
    df = read_delimited(spark, path, schema, sep, **options)
    block_key = F.concat_ws(" ", "_metadata.file_path", "_metadata.file_block_start")
    columns = schema.names if columns is None else columns
    projected_df = df.drop(*(name for name in schema.names if name not in columns))
    return number_presorted_rows(projected_df, block_key, "line_no").select(
        "line_no", *columns
    )


def read_export_file(
    spark: SparkSession, path: str, sep: str = TAB, single_lines: bool = False
) -> DataFrame:
    """Read any export as string columns named by its header, with record numbers in `row_seq`.

    Set `single_lines` only if no field contains a line break; it lets Spark split a file across tasks.
    """
    options = {"sep": sep, "multiLine": not single_lines}
    schema = spark.read.options(**_CSV_OPTIONS, **options).csv(path).schema
    # Spark names an unnamed column _c0, which would then fail validation against the same header.
    df = read_in_line_order(
        spark, path, schema, **options, enforceSchema="_c0" in schema.names
    )
    return df.withColumnRenamed("line_no", "row_seq")
