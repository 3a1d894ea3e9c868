"""Tests that the models beat their baselines on the holdout set without data leakage."""

import json
import math
from statistics import fmean, median, mode

import pytest

from lotline.plans.models import assessed_value_model, property_class_model
from tests.counties import read_county, write_county
from tests.support import to_multiset, run_sql


def write_county_with_modified_holdout(
    county, output_dir, table_name, key, get_overrides
):
    tables = read_county(county)
    tables[table_name] = [
        row | get_overrides(row) if row[key] % 5 == 0 else row
        for row in tables[table_name]
    ]
    return write_county(output_dir, **tables)


def test_value_model(spark, medium_county, tmp_path, caplog):
    caplog.set_level("INFO", "lotline")
    predictions_df = assessed_value_model(spark, medium_county)
    labeled_rows = predictions_df.filter("total_av > 0").collect()
    train_median = median(row.total_av for row in labeled_rows if not row.held_out)
    model_error = fmean(
        abs(math.log(row.predicted_av / row.total_av))
        for row in labeled_rows
        if row.held_out
    )
    baseline_error = fmean(
        abs(math.log(train_median / row.total_av))
        for row in labeled_rows
        if row.held_out
    )
    assert model_error < 0.5 * baseline_error
    assert f"held-out log error {str(model_error)[:5]}" in caplog.text

    modified_county = write_county_with_modified_holdout(
        medium_county,
        tmp_path,
        "assessment",
        "parcel_id",
        lambda _: {"total_av": 1, "land_av": 9},
    )
    new_predictions_df = assessed_value_model(spark, modified_county)
    assert to_multiset(new_predictions_df.drop("total_av")) == to_multiset(
        predictions_df.drop("total_av")
    )


def test_class_model(spark, medium_county, tmp_path):
    predictions_df = property_class_model(spark, medium_county)
    labeled_rows = predictions_df.filter("known_class IS NOT NULL").collect()
    majority_class = mode(row.known_class for row in labeled_rows if not row.held_out)
    accuracy = fmean(
        row.predicted_class == row.known_class for row in labeled_rows if row.held_out
    )
    assert (
        accuracy
        > fmean(
            row.known_class == majority_class for row in labeled_rows if row.held_out
        )
        + 0.25
    )

    modified_county = write_county_with_modified_holdout(
        medium_county,
        tmp_path,
        "assessment",
        "parcel_id",
        lambda _: {"prop_class": "another"},
    )
    new_predictions_df = property_class_model(spark, modified_county)
    assert to_multiset(new_predictions_df.drop("known_class")) == to_multiset(
        predictions_df.drop("known_class")
    )


def test_all_edge_case_parcels_get_valid_predictions(spark, odd_county):
    assessed_sql = "SELECT swis, parcel_id FROM assessment WHERE roll_yr = 2024"
    expected_keys = to_multiset(run_sql(odd_county, assessed_sql))
    value_predictions = assessed_value_model(spark, odd_county).collect()
    assert to_multiset(row[:2] for row in value_predictions) == expected_keys
    assert all(0 < row.predicted_av < math.inf for row in value_predictions)

    class_predictions = property_class_model(spark, odd_county).collect()
    train_classes = {
        row.known_class for row in class_predictions if not row.held_out
    } - {None}
    assert to_multiset(row[:2] for row in class_predictions) == expected_keys
    assert {row.predicted_class for row in class_predictions} <= train_classes


@pytest.mark.parametrize("parcels", [1, 3])
def test_constant_labels_yield_constant_predictions(spark, tmp_path, parcels):
    base_row = {"swis": "1", "roll_yr": 2024, "total_av": 5_000, "prop_class": "210"}
    assessments = [base_row | {"parcel_id": n} for n in range(parcels + 1)]
    county = write_county(tmp_path, assessment=assessments)
    assert {
        row.predicted_av for row in assessed_value_model(spark, county).collect()
    } == {5_000}
    assert {
        row.predicted_class for row in property_class_model(spark, county).collect()
    } == {"210"}


def test_class_model_handles_high_cardinality_labels(spark, tmp_path):
    classes = [code for code in range(150) for _ in range(25 if code < 100 else 15)]
    assessments = [
        {"swis": "1", "parcel_id": n, "roll_yr": 2024, "prop_class": str(code)}
        | {"total_av": 1_000 * (code + 1)}
        for n, code in enumerate(classes)
    ]
    predictions_df = property_class_model(
        spark, write_county(tmp_path, assessment=assessments)
    )
    rare_class_rows = predictions_df.filter(
        "held_out AND CAST(known_class AS INT) >= 100"
    ).collect()
    assert (
        fmean(row.predicted_class == row.known_class for row in rare_class_rows) > 0.95
    )


def test_value_model_handles_high_cardinality_districts(spark, tmp_path):
    assessments = [
        {
            "swis": str(district),
            "parcel_id": n,
            "roll_yr": 2024,
            "total_av": 500 * (district + 1),
        }
        for district in range(2_000)
        for n in range(5)
    ]
    predictions_df = assessed_value_model(
        spark, write_county(tmp_path, assessment=assessments)
    )
    assert all(
        0.9 < row.predicted_av / row.total_av < 1.1 for row in predictions_df.collect()
    )
