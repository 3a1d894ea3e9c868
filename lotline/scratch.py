"""Intermediate results, kept in the shared folder that `spark.checkpoint.dir` names.

Whatever is written here outlives the executor that wrote it, so a job can lose executors at any
time without recomputing, or renumbering, what it has already settled.
"""

import tempfile
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lotline.session import is_local_session


def get_app_scratch_dir(spark: SparkSession) -> str:
    """This application's own folder under `spark.checkpoint.dir`.

    Only a single-machine session may leave the setting out; it gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if checkpoint_dir is None:
            if not is_local_session(spark):
                raise RuntimeError(
                    "set spark.checkpoint.dir to a folder that all executors share"
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="lotline-")
        sc.setCheckpointDir(checkpoint_dir)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared scratch directory."""
    return f"{get_app_scratch_dir(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize `df` and truncate its lineage."""
    get_app_scratch_dir(df.sparkSession)
    return df.checkpoint()


def spool(df: DataFrame) -> tuple[DataFrame, int]:
    """Write `df` to a scratch Parquet table and return that table with its row count.

    Loops use this instead of `checkpoint`: a written table has accurate size statistics, whereas a
    checkpoint inherits a size estimate that multiplies with every self-join.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "spool")
    observation = Observation()
    df.observe(observation, F.count("*").alias("rows")).write.parquet(path)
    return spark.read.schema(df.schema).parquet(path), observation.get["rows"]
