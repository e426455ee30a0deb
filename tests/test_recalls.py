"""Tests for recalling the worst vendor-month: table scans and reporting edge cases."""

from pathlib import Path

import pytest

from meterlake.maintenance import recalls
from meterlake.plans.increments import extend_layers
from meterlake.sources.deliveries import find_landing_files
from tests.builders import JANUARY_TYPES, make_trip, write_trips
from tests.scans import filter_scans_by_table, recorded_scans


@pytest.fixture
def supplied(spark, landing, lake):
    """A two-month lake with duplicate trips; January's null vendor is the worst vendor-month."""
    parts = {
        ("01", "first"): [make_trip(), make_trip()],
        ("01", "second"): [make_trip()],
        ("01", "nameless"): [make_trip(VendorID=None), {}],
        ("02", "first"): [make_trip(), make_trip(), make_trip(fare_amount=-1.0)],
    }
    for (month, name), trips in parts.items():
        path = Path(landing, f"yellow_tripdata_2023-{month}.parquet", f"{name}.parquet")
        write_trips(path, trips, JANUARY_TYPES)
    extend_layers(lake, find_landing_files(spark, landing))
    return lake


def collect_recall_report(lake):
    return {
        row[:2]: row[2:] for row in recalls.recall_worst_vendor_month(lake).collect()
    }


def test_recall_scans_unaffected_months_once(supplied):
    with recorded_scans() as scans:
        collect_recall_report(supplied)
    for layer in (supplied.bronze, supplied.silver):
        assert (
            sum(
                not scan.partition_filters
                for scan in filter_scans_by_table(scans, layer)
            )
            == 1
        )


def test_successive_recalls_remove_null_vendor_then_entire_month(supplied):
    assert collect_recall_report(supplied) == {
        ("01", 1): (False, 3, 3, 3, 5),
        ("01", None): (True, 2, 0, 0, 5),
        ("02", 1): (False, 3, 3, 3, 5),
    }
    assert collect_recall_report(supplied) == {
        ("01", 1): (False, 3, 3, 3, 3),
        ("02", 1): (True, 3, 0, 0, 3),
    }


def test_inconsistent_layers_are_counted_independently(supplied):
    supplied.silver.overwrite(supplied.silver.read().distinct())
    assert collect_recall_report(supplied) == {
        ("01", 1): (False, 3, 3, 2, 3),
        ("01", None): (True, 2, 0, 0, 3),
        ("02", 1): (False, 3, 3, 2, 3),
    }


def test_report_shows_data_loss_in_another_month_during_recall(supplied, monkeypatch):
    original_extend_mart = recalls.extend_published_mart

    def extend_mart_after_data_loss(lake, year):
        lake.silver.current().empty_partition(year="2023", month="02")
        return original_extend_mart(lake, year)

    monkeypatch.setattr(recalls, "extend_published_mart", extend_mart_after_data_loss)
    assert collect_recall_report(supplied)["02", 1] == (False, 3, 3, 0, 3)
