"""Tests for reports, using small datasets with hand-calculated expected results."""

from datetime import date, datetime, timedelta

from meterlake.maintenance.reissues import reissue_corrections
from meterlake.marts.restatements import cash_tip_estimate, revenue_bridge
from meterlake.models.detours import route_detours
from meterlake.quality.volumes import daily_volume_alerts, late_arrival_profile
from tests.builders import (
    FEBRUARY_TABLE,
    JANUARY_TABLE,
    REISSUE_TABLE,
    write_landing_file,
    make_trip,
)


def test_revenue_bridge_reconciles_published_to_settled_revenue(spark, landing):
    totals = [1.0, 20.0, 20.0, 20.0, 300.0, -300.0, -77.0]
    null_count_trip = make_trip(total_amount=4000.0, passenger_count=None)
    negative_count_trip = make_trip(total_amount=50000.0, passenger_count=-1)
    trips = [make_trip(total_amount=total) for total in totals]
    write_landing_file(
        landing, JANUARY_TABLE, [*trips, null_count_trip, negative_count_trip]
    )
    assert [row[2:] for row in sorted(revenue_bridge(spark, landing).collect())] == [
        ("published", 5, 361.0),
        ("no_passenger_count", 1, 4000.0),
        ("repeated", -2, -40.0),
        ("refunded", -1, -300.0),
        ("settled", 3, 4021.0),
    ]


def test_volume_alerts_flag_drops_and_spikes_but_not_weekly_seasonality(spark, landing):
    anomalous_counts = {
        date(2023, 1, 19): 0,
        date(2023, 2, 21): 20,
        date(2023, 3, 7): 120,
    }
    trips = []
    for pickup in (datetime(2023, 1, 1, 9) + timedelta(day) for day in range(90)):
        baseline_count = 20 if pickup.weekday() == 6 else 60
        trips += [make_trip(pickup)] * anomalous_counts.get(
            pickup.date(), baseline_count
        )
    write_landing_file(landing, JANUARY_TABLE, trips)
    alerts_df = daily_volume_alerts(spark, landing).filter("alert IS NOT NULL")
    assert sorted(alerts_df.collect()) == [
        (date(2023, 1, 19), 0, 60.0, "low"),
        (date(2023, 2, 21), 20, 60.0, "low"),
        (date(2023, 3, 7), 120, 60.0, "high"),
    ]


def test_lateness_is_relative_to_file_month_and_excludes_clock_resets(spark, landing):
    days = [
        "2023-02-01",
        "2023-01-31",
        "2023-01-31",
        "2023-01-31",
        "2023-01-12",
        "2001-01-01",
    ]
    write_landing_file(
        landing, FEBRUARY_TABLE, [make_trip(f"{day} 12:00") for day in days]
    )
    profile = sorted(late_arrival_profile(spark, landing).collect())
    assert profile == [
        ("2023", "02", 1, 3, 36.0, 75.0),
        ("2023", "02", 20, 1, 12.0, 100.0),
    ]


def test_reissue_corrections_report_changes_per_trip(spark, landing):
    original_trips = [
        make_trip(VendorID=1),
        make_trip(VendorID=2, passenger_count=None),
        make_trip(VendorID=3),
    ]
    corrected_trip = make_trip(VendorID=2, tip_amount=5.0, total_amount=15.0)
    write_landing_file(landing, FEBRUARY_TABLE, original_trips)
    write_landing_file(
        landing,
        REISSUE_TABLE,
        [
            make_trip(VendorID=1),
            corrected_trip,
            make_trip(VendorID=4),
            make_trip(VendorID=4),
        ],
    )
    corrections_df = reissue_corrections(spark, landing)
    actual_df = corrections_df.select(
        "VendorID", "change", "changed_columns", "total_change"
    )
    assert sorted(actual_df.collect()) == [
        (2.0, "corrected", "passenger_count,tip_amount,total_amount", 3.0),
        (3.0, "withdrawn", None, -12.0),
        (4.0, "added", None, 24.0),
    ]


def test_cash_tips_are_estimated_from_similar_card_trips(spark, landing):
    card_trips = [
        make_trip(tip_amount=2.0),
        make_trip(tip_amount=4.0),
        make_trip(fare_amount=60.0, tip_amount=9.0),
    ]
    cash_trips = [
        make_trip(payment_type=2, fare_amount=fare, tip_amount=0.0)
        for fare in (12.0, 30.0)
    ]
    write_landing_file(landing, JANUARY_TABLE, card_trips + cash_trips)
    assert cash_tip_estimate(spark, landing).collect() == [
        (date(2023, 1, 10), 5, 2, 3.0, 3.0, 3.6)
    ]


def test_detours_are_priced_by_excess_miles_and_rare_routes_are_not_scored(
    spark, landing
):
    trips = [
        make_trip(trip_distance=distance) for distance in (1.9, 2.0, 2.0, 2.1, 8.0)
    ]
    rare_route_trips = [
        make_trip(trip_distance=distance, DOLocationID=3) for distance in (2.0, 8.0)
    ]
    write_landing_file(landing, JANUARY_TABLE, trips + rare_route_trips)
    assert sorted(row[2:] for row in route_detours(spark, landing).collect()) == [
        (1, 2, "detour", 5, 2.0, 8.0, 10.0, 7.5),
        (1, 3, "not_judged", 2, 5.0, 2.0, 10.0, None),
        (1, 3, "not_judged", 2, 5.0, 8.0, 10.0, None),
    ]
