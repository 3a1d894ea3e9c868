"""Tests that each job with a reference SQL query matches it on typical, edge-case and empty data."""

import importlib
import importlib.util

import pytest

from lotline.plans.catalog import JOBS, JOB_MODULES
from tests.support import assert_matches_sql, get_physical_plan, recorded_plans

STATEMENTS = {
    name.lower(): sql
    for module in JOB_MODULES
    if importlib.util.find_spec(f"{module.__name__}.sql")
    for name, sql in vars(importlib.import_module(f"{module.__name__}.sql")).items()
    if name.lower() in module.__all__
}

# These jobs are tested separately against brute force, an error bound or held-out rows.
WITHOUT_SQL = [
    "approx_distinct_owners",
    "approx_frequent_mail_addresses",
    "approx_print_key_overlap",
    "approx_value_quantiles",
    "assessed_value_model",
    "owner_entity_resolution",
    "property_class_model",
]

UNSCALABLE_OPERATORS = ["CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython"]


@pytest.mark.parametrize("county", ["small_county", "odd_county", "empty_county"])
@pytest.mark.parametrize("name", STATEMENTS)
def test_job_matches_reference_sql(spark, request, name, county):
    data_dir = request.getfixturevalue(county)
    with recorded_plans(spark) as plans:
        result_df = JOBS[name](spark, data_dir)
    assert_matches_sql(result_df, data_dir, STATEMENTS[name])
    executed_plans = "".join([*plans, get_physical_plan(result_df)])
    assert not [
        operator for operator in UNSCALABLE_OPERATORS if operator in executed_plans
    ]


@pytest.mark.parametrize("name", WITHOUT_SQL)
def test_job_handles_empty_tables(spark, empty_county, name):
    rows = JOBS[name](spark, empty_county).collect()
    assert rows == ([(0, 0, 0, 0)] if name == "approx_print_key_overlap" else [])
