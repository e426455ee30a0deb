"""Test that approximate aggregates stay within their error bounds of the exact values."""

import bisect

import pytest

from meterlake.estimates import columns, routes
from tests.brute_force import group_by_key
from tests.builders import JANUARY_TYPES
from tests.comparing import select


def test_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    unpivot_sql = """
        UNPIVOT (SELECT pickup_date, fare_amount, trip_distance, seconds::DOUBLE AS seconds
                 FROM reported)
        ON fare_amount, trip_distance, seconds
    """
    values_by_key = group_by_key(
        select(data_dir, f"SELECT * FROM ({unpivot_sql}) WHERE isfinite(value)")
    )
    estimates = columns.approx_daily_quantiles(spark, data_dir).collect()
    assert sorted(row[:2] for row in estimates) == sorted(values_by_key)
    for day, measure, count, *quantiles in estimates:
        values = sorted(values_by_key[day, measure])
        assert count == len(values)
        assert quantiles == sorted(quantiles)
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = values.index(estimate) + 1
            max_rank = bisect.bisect_right(values, estimate)
            tolerance = 0.002 * count + 1
            assert min_rank - tolerance <= probability * count <= max_rank + tolerance


def test_cardinalities_are_within_five_percent(spark, data_dir):
    column_queries = (
        f"""SELECT month, '{name.lower()}', count({name}), count(DISTINCT {name})
            FROM (VALUES ('01'), ('02'), ('03'), ('all')) months(month)
            LEFT JOIN (SELECT {name}, unnest([month, 'all']) AS month FROM bronze) USING (month)
            GROUP BY month""" for name in (*JANUARY_TYPES, "cbd_fee")
    )
    exact = sorted(select(data_dir, " UNION ALL ".join(column_queries)))
    assert_counts_and_estimates(
        columns.approx_column_cardinality(spark, data_dir), exact
    )


def test_distinct_routes_are_within_five_percent(spark, data_dir):
    exact = select(
        data_dir,
        """SELECT grain, date_trunc(grain, pickup_date)::DATE, count(*),
                  count(DISTINCT (pickup_location_id, dropoff_location_id))
           FROM (SELECT *, unnest(['day', 'week', 'month', 'year']) AS grain FROM reported)
           GROUP BY ALL""",
    )
    assert_counts_and_estimates(
        routes.approx_distinct_routes(spark, data_dir), sorted(exact)
    )


def assert_counts_and_estimates(actual_df, exact):
    """Assert that all columns match exactly except the last, which may differ by up to 5% or 2."""
    rows = sorted(actual_df.collect())
    assert [row[:-1] for row in rows] == [row[:-1] for row in exact]
    assert [row[-1] for row in rows] == pytest.approx(
        [row[-1] for row in exact], rel=0.05, abs=2
    )
    assert all(estimate == 0 for *_, count, estimate in rows if count == 0)
