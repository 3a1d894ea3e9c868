"""Tests that delimited I/O preserves values and line order. Edge-case values are synthetic."""

from pathlib import Path

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lotline.schemas import LONG, TEXT, struct
from lotline.sources.delimited import (
    COMMA,
    TAB,
    publish_delimited,
    read_delimited,
    read_export_file,
    read_in_line_order,
    write_delimited,
)
from tests.support import to_multiset, configured, table

PAIR_SCHEMA = struct(left=TEXT, right=TEXT)
VALUES = st.none() | st.text(' \t\n\r",\\#0a\xa0é🏠\x00\ufeff\x85\u2028', max_size=6)


@pytest.mark.parametrize("sep", [COMMA, TAB])
@settings(max_examples=6, deadline=None, database=None)
@given(rows=st.lists(st.tuples(VALUES, VALUES), min_size=40, max_size=60))
@example(rows=[(None, None), ("left", "right"), ("nan", "007"), ("x" * 10**5, " ")])
@example(rows=[("a\r\nb", "\r"), ('"\x00', '""'), ('"', '\\"')])
def test_round_trip_preserves_values_except_empty_strings(
    spark, tmp_path_factory, sep, rows
):
    path = str(tmp_path_factory.mktemp("text") / "rows")
    write_delimited(table(spark, "left string, right string", rows), path, sep)
    expected = (tuple(value or None for value in row) for row in rows)
    assert to_multiset(read_delimited(spark, path, PAIR_SCHEMA, sep)) == to_multiset(
        expected
    )


def test_fields_are_quoted_only_when_needed(spark, tmp_path):
    df = table(
        spark, "a string, b string, c string, d string", [(" 007 ", "", 'x"y', "1\n2")]
    )
    path = publish_delimited(
        df.coalesce(1), str(tmp_path), TAB, headers={"a": "account"}
    )
    [file] = Path(path).glob("*.tsv")
    assert file.read_text() == 'account\tb\tc\td\n 007 \t\t"x""y"\t"1\n2"\n'


@pytest.mark.parametrize(
    "text", ["right,left\n1,2\n", "left\n1\n", "left,right\na,b\n"]
)
def test_read_fails_on_schema_mismatch(spark, tmp_path, text):
    (tmp_path / "rows.csv").write_text(text)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_delimited(spark, str(tmp_path), struct(left=TEXT, right=LONG)).collect()


@pytest.mark.parametrize("multi_line", [True, False])
def test_lines_are_numbered_across_files_and_splits(spark, tmp_path, multi_line):
    next_line = 1
    for part, line_count in {2: 3, 9: 400, 10: 0, 11: 150, 100: 1}.items():
        lines = (f"{line}\tx\r\n" for line in range(next_line, next_line + line_count))
        (tmp_path / f"part-{part}.tsv").write_text("left\tright\r\n" + "".join(lines))
        next_line += line_count
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        df = read_in_line_order(spark, str(tmp_path), PAIR_SCHEMA, multiLine=multi_line)
    assert to_multiset(df) == to_multiset(
        (line, str(line), "x") for line in range(1, next_line)
    )


def test_single_task_write_limits_rows_per_file_and_preserves_order(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("lotline.sources.delimited.ROWS_PER_FILE", 10)
    input_df = spark.range(1, 126, numPartitions=1).selectExpr(
        "string(id) AS left", "'\\n' AS right"
    )
    path = publish_delimited(input_df, str(tmp_path), TAB)
    assert len(list(Path(path).glob("*.tsv"))) == 13
    result_df = read_in_line_order(spark, path, PAIR_SCHEMA, columns=["left"])
    assert to_multiset(result_df) == to_multiset(
        (line, str(line)) for line in range(1, 126)
    )


def test_export_with_unnamed_index_infers_columns_from_header(spark, tmp_path):
    (tmp_path / "old.tsv").write_text('\tparcel_id\tremarks\n0\t007\t"a\nb"\n1\t8\t\n')
    df = read_export_file(spark, str(tmp_path / "old.tsv")).orderBy(F.col("row_seq"))
    assert df.columns == ["row_seq", "_c0", "parcel_id", "remarks"]
    assert df.collect() == [(1, "0", "007", "a\nb"), (2, "1", "8", None)]


def test_export_with_single_line_records_is_read_in_multiple_partitions(
    spark, tmp_path
):
    (tmp_path / "old.tsv").write_text(
        "parcel_id\n" + "".join(f"{n}\n" for n in range(1, 501))
    )
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        df = read_export_file(spark, str(tmp_path / "old.tsv"), single_lines=True)
    assert df.rdd.getNumPartitions() > 1
    assert to_multiset(df) == to_multiset((n, str(n)) for n in range(1, 501))
