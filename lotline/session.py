"""Spark session setup for the CLI."""

import os
from pathlib import Path

from pyspark import SparkContext
from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # AQE splits skewed join partitions at runtime; see lotline.operators.joins.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # This rule eliminates a join whose lookup side is empty, which also removes its skew handling.
    "spark.sql.adaptive.optimizer.excludedRules": (
        "org.apache.spark.sql.execution.adaptive.AQEPropagateEmptyRelation"
    ),
    # A run executes many short queries in one session. These settings reduce per-query overhead.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # The streaming jobs accept arbitrarily late data, so their state must be stored on disk.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def get_session(app_name: str = "lotline") -> SparkSession:
    """Return the active session, or create one with `DEFAULTS` for settings the cluster omits."""
    active_session = SparkSession.getActiveSession()
    if active_session is not None:
        return active_session
    # Settings from spark-submit and spark-defaults.conf are exposed as JVM system properties.
    conf = {
        key: DEFAULTS[key]
        for key in DEFAULTS
        if SparkContext.getSystemProperty(key) is None
    }
    return SparkSession.builder.config(map=conf).appName(app_name).getOrCreate()


def is_local_session(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where tasks share the driver's memory and disk."""
    return spark.sparkContext.master.split("[")[0] == "local"


def add_package_to_worker_path(spark: SparkSession) -> None:
    """Add this package's parent directory to the Python workers' `PYTHONPATH` in local mode.

    On a cluster the package is installed on the nodes or shipped with `--py-files`.
    """
    if is_local_session(spark):
        environment = spark.sparkContext.environment
        existing_paths = environment.get("PYTHONPATH", "").split(os.pathsep)
        paths = dict.fromkeys(
            [*filter(None, existing_paths), str(Path(__file__).parent.parent)]
        )
        environment["PYTHONPATH"] = os.pathsep.join(paths)
