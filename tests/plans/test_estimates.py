"""Tests that sketch estimates stay within their error bounds of the exact results."""

from bisect import bisect_left, bisect_right

import pytest

from lotline.plans.linking import approx_print_key_overlap
from lotline.plans.owners import approx_distinct_owners, approx_frequent_mail_addresses
from lotline.plans.owners.sql import COMPARABLE_NAME, ZIP5
from lotline.plans.roll import approx_value_quantiles
from lotline.plans.roll.values import QUANTILES
from lotline.plans.sql import OWNER_LINKS, POINTS, normalize_text
from tests.counties import feature, write_county
from tests.support import to_multiset, configured, run_sql


@pytest.fixture(scope="module")
def crowded_county(tmp_path_factory):
    """A county with more distinct keys than any sketch can count exactly."""
    parcels = [
        {"swis": "1", "parcel_id": n, "print_key": f"key {n}"} for n in range(200_000)
    ]
    features = [feature(n, n, PRINTKEY=f"key {n}") for n in range(150_000, 300_000)]
    data_dir = tmp_path_factory.mktemp("crowded")
    owners = [
        {
            "mail_st_nbr": str(n if n % 3 else int(n**0.4)),
            "mail_st_rt": "Elm",
            "mail_zip": "1",
        }
        for n in range(200_000)
    ]
    return write_county(
        data_dir, parcel=parcels, address_feature=features, roll_owner=owners
    )


@pytest.fixture(params=["odd_county", "large_county"])
def county(spark, request):
    """An input directory, read in many partitions so that sketches have to be merged."""
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "200k"}):
        yield request.getfixturevalue(request.param)


def collect_by_key(rows):
    return {row[:-1]: row[-1] for row in to_multiset(rows)}


def test_distinct_owners(spark, county):
    exact_sql = f"""
    SELECT roll_yr, swis, count(DISTINCT name)
    FROM (SELECT *, {COMPARABLE_NAME} AS name FROM ({OWNER_LINKS}) WHERE owner_type = 'P')
    WHERE name IS NOT NULL GROUP BY GROUPING SETS ((roll_yr, swis), (roll_yr))
    """
    estimates = collect_by_key(approx_distinct_owners(spark, county))
    assert estimates == pytest.approx(
        collect_by_key(run_sql(county, exact_sql)), rel=0.05, abs=2
    )


def test_value_quantiles(spark, county):
    exact_sql = """
    SELECT roll_yr, prop_class, list(total_av ORDER BY total_av)
    FROM assessment WHERE total_av > 0 GROUP BY ALL
    """
    groups = collect_by_key(run_sql(county, exact_sql))
    estimates = approx_value_quantiles(spark, county).collect()
    assert len(estimates) == len(groups)
    for row in estimates:
        values = groups[row.roll_yr, row.prop_class]
        assert row.parcels == len(values)
        assert row.p10 <= row.p50 <= row.p90 <= row.p99
        for name, quantile in QUANTILES.items():
            ranks = range(
                bisect_left(values, row[name]) + 1, bisect_right(values, row[name]) + 1
            )
            rank_error = min(abs(rank - quantile * len(values)) for rank in ranks)
            assert rank_error <= len(values) / 200 + 1


@pytest.mark.parametrize(
    "county", ["odd_county", "large_county", "crowded_county"], indirect=True
)
def test_frequent_mail_addresses(spark, county):
    exact_sql = f"""
    SELECT {normalize_text("mail_st_nbr")} AS a, {normalize_text("mail_st_rt")} AS b, {ZIP5} AS c, count(*)
    FROM roll_owner WHERE a || b || c IS NOT NULL GROUP BY ALL
    """
    counts = collect_by_key(run_sql(county, exact_sql))
    estimates = collect_by_key(approx_frequent_mail_addresses(spark, county))
    error_bound = sum(counts.values()) / 1_000
    assert {address for address in counts if counts[address] >= 2 * error_bound} <= set(
        estimates
    )
    for address, estimate in estimates.items():
        assert counts[address] >= error_bound >= abs(estimate - counts[address])


@pytest.mark.parametrize(
    "county", ["odd_county", "large_county", "crowded_county"], indirect=True
)
def test_print_key_overlap(spark, county):
    roll_keys, feed_keys = (
        set(
            to_multiset(
                run_sql(
                    county,
                    f"SELECT print_key FROM {source} WHERE print_key IS NOT NULL",
                )
            )
        )
        for source in ("parcel", f"({POINTS})")
    )
    *sizes, overlap = approx_print_key_overlap(spark, county).first()
    assert sizes == pytest.approx(
        [len(roll_keys), len(feed_keys), len(roll_keys | feed_keys)], rel=0.03
    )
    assert overlap == pytest.approx(
        len(roll_keys & feed_keys), abs=0.05 * len(roll_keys | feed_keys)
    )
