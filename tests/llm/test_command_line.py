"""Test running a corpus query by name from the command line."""

from lotline.llm.__main__ import main
from tests.llm.texts import read_parquet_rows


def test_query_publishes_one_row_per_document(spark, corpus, tmp_path, capsys):
    main(["document_languages", f"--input={corpus}", f"--output={tmp_path}"])
    published = spark.read.parquet(capsys.readouterr().out.strip())
    assert published.count() == len(read_parquet_rows(corpus, "documents"))
