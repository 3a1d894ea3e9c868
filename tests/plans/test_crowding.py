"""Tests that jobs stay exact when a hot blocking key or dense location triggers skew handling."""

import random

import pytest

from lotline.plans.linking import (
    relink_by_nearest_parcel,
    relink_by_similar_street,
    sql,
)
from lotline.plans.owners import owner_entity_resolution
from tests.counties import feature, write_county
from tests.support import assert_matches_sql

PARCELS = 400


@pytest.fixture(scope="module")
def packed_county(tmp_path_factory):
    """Write synthetic streets and companies a few feet apart, sharing one ZIP and house number."""
    rng = random.Random(12)
    grid_points = rng.sample(
        [(east, north) for east in range(1, 41) for north in range(1, 41)], PARCELS
    )
    parcels, features, owners = [], [], []
    for parcel_id, (east, north) in enumerate(grid_points):
        name = "".join(rng.choices("ABCDEFGHIK", k=10))
        key = {"swis": "1", "parcel_id": parcel_id}
        location = {"loc_zip": "00101", "loc_st_nbr": "1", "loc_st_name": name}
        parcels.append(
            key | location | {"print_key": name, "grid_east": east, "grid_north": north}
        )
        for i, spelling in enumerate([name, name[:4] + name[5:]]):
            record_id = 2 * parcel_id + i
            point = (east + rng.uniform(-9, 9), north + rng.uniform(-9, 9))
            address = {"ZIPCODE": "00101", "ST_NUMBER": 1, "ST_NAME": spelling}
            features.append(
                feature(record_id, record_id, point, PRINTKEY=spelling, **address)
            )
            mail_address = {
                "mail_zip": "00101",
                "mail_st_nbr": "1",
                "mail_st_rt": "Dock St",
            }
            owners.append(
                key
                | mail_address
                | {"owner_id": record_id, "owner_last_name": f"{spelling} LLC"}
            )
    data_dir = tmp_path_factory.mktemp("packed")
    return write_county(
        data_dir, parcel=parcels, address_feature=features, roll_owner=owners
    )


def test_relink_by_similar_street_matches_reference_sql(spark, packed_county):
    proposals_df = relink_by_similar_street(spark, packed_county)
    assert_matches_sql(proposals_df, packed_county, sql.RELINK_BY_SIMILAR_STREET)


def test_relink_by_nearest_parcel_matches_reference_sql(spark, packed_county):
    proposals_df = relink_by_nearest_parcel(spark, packed_county)
    assert_matches_sql(proposals_df, packed_county, sql.RELINK_BY_NEAREST_PARCEL)


def test_distinct_companies_at_same_address_are_not_merged(spark, packed_county):
    resolved_owners = owner_entity_resolution(spark, packed_county).collect()
    assert len(resolved_owners) == 2 * PARCELS
    assert all(
        row.entity_id == f"1/{row.parcel_id}/{2 * row.parcel_id}"
        for row in resolved_owners
    )
