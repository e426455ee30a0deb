"""Tests for the monthly refresh job: stage order, retries, resuming and idempotency."""

import os
from pathlib import Path

import pytest

from meterlake.layers.bronze import to_bronze
from meterlake.layers.silver import to_silver
from meterlake.maintenance.layout import compact
from meterlake.maintenance.reissues import replace_month
from meterlake.plans import increments, refresh
from meterlake.sources.deliveries import LandingFile, find_landing_files
from tests.builders import (
    FEBRUARY_TABLE,
    JANUARY_TABLE,
    JANUARY_TYPES,
    MARCH_TABLE,
    REISSUE_TABLE,
    write_landing_file,
    make_trip,
    write_trips,
)


@pytest.fixture
def quarter(landing):
    for table in (JANUARY_TABLE, FEBRUARY_TABLE, MARCH_TABLE):
        write_landing_file(landing, table, [make_trip(), make_trip(fare_amount=-1.0)])
    return landing


def make_stub_stages(calls, failure_counts):
    """Return stub stages a, b and c that record calls and fail ``failure_counts[name]`` times."""

    def make_stage(name):
        def run():
            calls.append(name)
            if calls.count(name) <= failure_counts.get(name, 0):
                raise OSError(f"{name} is down")

        return run

    return {name: make_stage(name) for name in "abc"}


def test_failed_stage_is_retried_once_after_two_minutes(lake, monkeypatch):
    calls = []
    monkeypatch.setattr(refresh, "sleep", calls.append)
    assert refresh.run_stages(lake, make_stub_stages(calls, {"b": 1})) == {
        "a": 1,
        "b": 2,
        "c": 1,
    }
    assert calls == ["a", "b", 120, "b", "c"]


def test_run_stops_after_second_failure_and_can_resume(lake):
    calls = []
    stages = make_stub_stages(calls, {"b": 2})
    with pytest.raises(refresh.StageFailed, match="b failed 2 times: b is down"):
        refresh.run_stages(lake, stages, "march", retry_delay_seconds=0)
    assert calls == ["a", "b", "b"]
    refresh.run_stages(lake, stages, "march", retry_delay_seconds=0)
    assert calls[3:] == ["b", "c"]


def test_missing_and_empty_files_stop_the_run_before_bronze(lake, landing):
    write_landing_file(landing, JANUARY_TABLE, [make_trip()])
    Path(landing, f"{FEBRUARY_TABLE}.parquet").write_bytes(bytes(1000))
    with pytest.raises(
        refresh.StageFailed, match="2023-02.parquet, yellow_tripdata_2023-03"
    ):
        refresh.run_stages(
            lake, refresh.monthly_stages(lake, landing), retry_delay_seconds=0
        )
    assert not lake.bronze.exists()


def test_refresh_is_idempotent(lake, quarter):
    for _ in range(2):
        refresh.run_stages(
            lake, refresh.monthly_stages(lake, quarter), retry_delay_seconds=0
        )
    assert lake.bronze.read().count() == lake.silver.read().count() == 6
    assert (
        lake.published_mart.read(1).collect() == lake.published_mart.read(2).collect()
    )


def test_partial_silver_write_is_not_visible_and_is_discarded(spark, lake, quarter):
    stages = refresh.monthly_stages(lake, quarter)

    def fail_after_partial_write():
        partial_df = to_silver(lake.bronze.read()).filter("month = '01'")
        partial_df.write.partitionBy("year", "month").parquet(lake.silver.draft().path)
        raise OSError("stopped")

    def retry_silver():
        assert not lake.silver.exists()
        stages["silver"]()

    silver_attempts = iter([fail_after_partial_write, retry_silver])
    attempt_counts = refresh.run_stages(
        lake, {**stages, "silver": lambda: next(silver_attempts)()}, None, 0
    )
    landing_df = to_bronze(spark, find_landing_files(spark, quarter))
    assert refresh.summarize_run(lake, landing_df, attempt_counts).orderBy(
        "position"
    ).collect() == [
        ("landing", 1, 1, 6, 6),
        ("bronze", 2, 1, 6, 6),
        ("silver", 3, 2, 6, 6),
        ("gold", 4, 1, 1, 3),
        ("tests", 5, 1, 1, 3),
    ]


def test_run_with_source_url_downloads_missing_files_first(lake, landing, tmp_path):
    source_dir = tmp_path / "published"
    names = [f"yellow_tripdata_2023-0{month}.parquet" for month in (1, 2, 3)]
    for name in names:
        write_trips(source_dir / name, [make_trip(total_amount=10.0)], JANUARY_TYPES)
    write_trips(Path(landing, names[0]), [make_trip(total_amount=1.0)], JANUARY_TYPES)
    Path(landing, names[1]).touch()
    stages = refresh.monthly_stages(lake, landing, source_url=source_dir.as_uri())
    refresh.run_stages(lake, stages, retry_delay_seconds=0)
    assert lake.published_mart.read().first().total_revenue == 21.0


def incremental_revenue(lake, landing):
    stages = increments.incremental_stages(lake, landing, months=[1])
    assert set(refresh.run_stages(lake, stages, retry_delay_seconds=0).values()) == {1}
    return {
        row.pickup_date.day: row.total_revenue
        for row in lake.published_mart.read().collect()
    }


def test_incremental_run_does_not_rewrite_or_reaggregate_earlier_months(lake, landing):
    write_landing_file(
        landing, JANUARY_TABLE, [make_trip("2023-01-10 08:00", total_amount=1.0)]
    )
    assert incremental_revenue(lake, landing) == {10: 1.0}
    # Simulate an out-of-band change that only affects the mart if January is reaggregated.
    lake.silver.overwrite(lake.silver.read().replace(1.0, 5000.0, "total_amount"))
    january_files = set(lake.silver.read().inputFiles())

    write_landing_file(
        landing,
        MARCH_TABLE,
        [make_trip("2023-01-10 09:00", total_amount=20.0, cbd_fee=1)],
    )
    assert incremental_revenue(lake, landing) == {10: 21.0}
    assert january_files < set(lake.silver.read().inputFiles())
    assert {row.cbd_fee for row in lake.silver.read().collect()} == {None, 1.0}


def test_incremental_run_reflects_reissue_and_preserves_compacted_files(lake, landing):
    write_landing_file(
        landing, JANUARY_TABLE, [make_trip("2023-01-10 08:00", total_amount=1.0)]
    )
    write_landing_file(
        landing, FEBRUARY_TABLE, [make_trip("2023-02-11 08:00", total_amount=20.0)]
    )
    assert incremental_revenue(lake, landing) == {10: 1.0, 11: 20.0}

    reissue_path = write_landing_file(
        landing, REISSUE_TABLE, [make_trip("2023-02-12 08:00", total_amount=300.0)]
    )
    replace_month(lake, LandingFile.at(str(reissue_path)))
    compact(lake.silver)
    compacted_files = set(lake.silver.read().inputFiles())
    assert incremental_revenue(lake, landing) == {10: 1.0, 12: 300.0}
    assert set(lake.silver.read().inputFiles()) == compacted_files


def test_partially_loaded_silver_month_is_reloaded(lake, quarter):
    refresh.monthly_stages(lake, quarter)["bronze"]()
    lake.silver.overwrite(
        to_silver(lake.bronze.read()).filter("is_valid_trip OR month <> '02'")
    )
    increments.extend_silver(lake)
    assert lake.silver.read().count() == 6


def test_incremental_run_ingests_new_part_files_and_replaced_files(lake, landing):
    january_dir = Path(landing, "yellow_tripdata_2023-01.parquet")
    write_trips(
        january_dir / "part-0.parquet", [make_trip(total_amount=1.0)], JANUARY_TYPES
    )
    write_landing_file(
        landing, FEBRUARY_TABLE, [make_trip("2023-02-11 08:00", total_amount=20.0)]
    )
    write_landing_file(
        landing, MARCH_TABLE, [make_trip("2023-03-12 08:00", total_amount=300.0)]
    )
    assert incremental_revenue(lake, landing) == {10: 1.0, 11: 20.0, 12: 300.0}

    write_trips(
        january_dir / "part-1.parquet", [make_trip(total_amount=1.0)] * 9, JANUARY_TYPES
    )
    write_landing_file(
        landing, FEBRUARY_TABLE, [make_trip("2023-02-11 08:00", total_amount=40.0)]
    )
    write_landing_file(landing, MARCH_TABLE, [])
    assert incremental_revenue(lake, landing) == {10: 10.0, 11: 40.0}


def test_incremental_run_without_new_data_reads_no_trip_files(lake, quarter):
    expected = incremental_revenue(lake, quarter)
    # Corrupt every trip file, preserving its size and mtime, so that any read would fail.
    for folder in (quarter, lake.bronze.path, lake.silver.path):
        for path in filter(Path.is_file, Path(folder).rglob("*.parquet")):
            file_stat = path.stat()
            path.write_bytes(bytes(file_stat.st_size))
            os.utime(path, ns=(file_stat.st_atime_ns, file_stat.st_mtime_ns))
    assert incremental_revenue(lake, quarter) == expected
