"""Run independent steps of a job concurrently."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently(
    spark: SparkSession, *steps: Callable[[], Any], at_once: int | None = None
) -> list[Any]:
    """Run `steps` concurrently and return their results. Any failure is raised after all finish.

    This lets Spark schedule tasks from other steps on executors that one step leaves idle.
    `at_once` is the maximum number of concurrent steps.
    """
    with ThreadPoolExecutor(at_once or len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
