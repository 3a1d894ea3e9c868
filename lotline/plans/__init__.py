"""Spark jobs, grouped by domain.

Transformation functions take and return DataFrames. Functions that take `(spark, data_dir)` are
complete jobs over a directory of input tables; each subpackage lists its jobs in `__all__`. Jobs
that write output also take an `output_dir`, which defaults to a new scratch directory.

Each subpackage's `sql` module contains equivalent DuckDB reference queries, which the tests use to
validate the job results.
"""
