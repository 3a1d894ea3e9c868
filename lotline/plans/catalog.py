"""Catalog of all batch jobs, keyed by name."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from lotline.plans import accounts, exports, feed, linking, models, owners, roll, steps

JOB_MODULES = (exports, roll, feed, linking, accounts, owners, models, steps)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: getattr(module, name) for module in JOB_MODULES for name in module.__all__
}
