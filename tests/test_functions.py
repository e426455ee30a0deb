"""Test exact rounding and wall-clock arithmetic against Python's Decimal and datetime."""

import math
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from meterlake.functions import clock, money
from tests.builders import INF, NAN
from tests.comparing import assert_same_rows

AMOUNTS = st.one_of(
    st.decimals(-3, 3, places=2),
    st.decimals(-3, 3, places=3),
    st.decimals(-(10**9), 10**9, places=2),
)
TIMES = st.datetimes(datetime(1900, 1, 1), datetime(2100, 1, 1))


def round_to_cents(value: Decimal) -> float:
    return float(value.quantize(Decimal("0.01"), ROUND_HALF_UP))


def compute_totals_and_means(spark, groups):
    arrow_table = pa.table(
        {
            "group": [
                group_id for group_id, amounts in enumerate(groups) for _ in amounts
            ],
            "x": pa.array(
                [amount for amounts in groups for amount in amounts], pa.float64()
            ),
        }
    )
    grouped = spark.createDataFrame(arrow_table).groupBy("group")
    sums_df = grouped.agg(F.count("x").alias("n"), *money.exact_sum("x")).orderBy(
        "group"
    )
    return sums_df.select(
        money.rounded_total("x"), money.rounded_mean("x", "n")
    ).collect()


@settings(max_examples=10, deadline=None, derandomize=True, database=None)
@given(st.lists(st.lists(AMOUNTS, min_size=1, max_size=4), min_size=30, max_size=60))
def test_totals_and_means_match_decimal_rounding(spark, groups):
    actual = compute_totals_and_means(
        spark, [[float(amount) for amount in group] for group in groups]
    )
    assert actual == [
        (round_to_cents(sum(group)), round_to_cents(sum(group) / len(group)))
        for group in groups
    ]


def test_totals_and_means_handle_nan_infinity_null_and_large_values(spark):
    groups = [
        [1.0, NAN],
        [1.0, INF],
        [INF, -INF],
        [None],
        [None, 2.0],
        [1e300, 1e300],
        [2e13, 0.5],
    ]
    expected = [
        (NAN, NAN),
        (INF, INF),
        (NAN, NAN),
        (None, None),
        (2.0, 2.0),
        (2e300, 1e300),
    ]
    assert_same_rows(
        compute_totals_and_means(spark, groups), [*expected, (2e13 + 0.5, 1e13 + 0.25)]
    )


def test_small_negative_mean_rounds_to_positive_zero(spark):
    [(_, mean)] = compute_totals_and_means(spark, [[-0.01, 0.0, 0.0]])
    assert math.copysign(1, mean) == 1


@pytest.mark.parametrize(("missing_cents", "mean"), [(0, 27.01), (1, 27.0)])
def test_mean_rounding_is_exact_over_a_trillion_rows(spark, missing_cents, mean):
    total_cents = 27005 * 10**11 - missing_cents
    sums_df = spark.sql(
        f"SELECT {total_cents} AS x_hundredths, 0D AS x_remainder, {10**12} AS n"
    )
    assert sums_df.select(money.rounded_mean("x", "n")).first() == (mean,)


def test_percentages_round_half_up(spark):
    counts_df = spark.sql(
        "SELECT * FROM VALUES (2L, 3L), (1, 800), (29, 20000), (0, 0) AS (a, b)"
    )
    percentages = counts_df.select(money.rounded_percent("a", "b")).collect()
    assert percentages == [(66.67,), (0.13,), (0.15,), (None,)]


def test_whole_cents_matches_decimal_rounding(spark):
    amounts_df = spark.createDataFrame(
        pa.table({"x": [1.005, -1.005, 2.675, 0.30000001192, 1.0049]})
    )
    cents = [row[0] for row in amounts_df.select(money.whole_cents("x")).collect()]
    assert cents == [101, -101, 268, 30, 100]


@settings(max_examples=10, deadline=None, derandomize=True, database=None)
@given(st.lists(st.tuples(TIMES, TIMES), min_size=30, max_size=60))
def test_clock_functions_ignore_session_time_zone(spark, intervals):
    dst_gap_interval = (
        datetime(2023, 3, 12, 2, 30, 0, 900000),
        datetime(2023, 3, 12, 3, 0, 0, 1),
    )
    intervals = [*intervals, dst_gap_interval]
    timestamps = pa.table(
        dict(zip(["pickup_datetime", "dropoff_datetime"], zip(*intervals)))
    )
    schema = "pickup_datetime TIMESTAMP_NTZ, dropoff_datetime TIMESTAMP_NTZ"
    actual_df = spark.createDataFrame(timestamps, schema).select(
        clock.trip_seconds(),
        clock.trip_minutes(),
        clock.start_of_hour("pickup_datetime"),
        clock.from_epoch_seconds(clock.epoch_seconds("pickup_datetime")),
    )

    def compute_expected_row(pickup, dropoff):
        pickup = pickup.replace(microsecond=0)
        dropoff = dropoff.replace(microsecond=0)
        seconds = (dropoff - pickup) // timedelta(seconds=1)
        return (
            seconds,
            round_to_cents(Decimal(seconds) / 60),
            pickup.replace(minute=0, second=0),
            pickup,
        )

    assert actual_df.collect() == [
        compute_expected_row(*interval) for interval in intervals
    ]
