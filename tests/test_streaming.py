"""Tests that streaming matches batch output regardless of arrival order, batch size or restarts."""

import os
import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from meterlake.crosscheck import expected_sql
from meterlake.streaming import figures, rows, sinks
from meterlake.streaming.arrivals import (
    NoLandingFilesError,
    UnexpectedLandingFileError,
    arriving_bronze,
    arriving_trips,
)
from tests.builders import (
    JANUARY_TABLE,
    JANUARY_TYPES,
    MARCH_TABLE,
    write_landing_file,
    make_trip,
    write_trips,
)
from tests.comparing import assert_same_table, run_duckdb_query, select

STREAM_REFERENCE_SQL = {
    rows.feed_bronze: "layers/bronze_rows",
    rows.feed_silver: "layers/silver_rows",
    rows.feed_distinct_trips: "streaming/distinct_trips",
    figures.feed_daily_revenue: "layers/published_daily_revenue",
    figures.feed_hourly_quality: "streaming/hourly_quality",
    figures.feed_zone_demand: "streaming/zone_demand",
    figures.feed_closed_books: "streaming/closed_books",
}


def delete_last_commits(lake):
    """Delete each checkpoint's latest commit to simulate a crash after the batch was written."""
    for commits_dir in Path(lake.root).glob("streams/*/checkpoint/commits"):
        last_batch_id = max(
            int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
        )
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def test_quarantine_matches_invalid_rows_after_batch_replay(spark, awkward_dir, lake):
    rows.feed_silver(lake, arriving_trips(spark, awkward_dir))
    delete_last_commits(lake)
    rows.feed_silver(lake, arriving_trips(spark, awkward_dir))
    expected = run_duckdb_query(awkward_dir, expected_sql("quality/quarantine"))
    quarantine_df = lake.streamed_rows("quarantine").read()
    assert_same_table(quarantine_df.select(*expected.schema.names), expected)


def test_late_trips_are_written_to_separate_table(spark, awkward_dir, lake):
    figures.feed_closed_books(lake, arriving_trips(spark, awkward_dir))
    late_df = lake.streamed_rows("late_trips").read().filter("month = '03'")
    condition = "is_valid_trip AND month = '03' AND pickup_date < DATE '2023-02-26'"
    [(expected,)] = select(
        awkward_dir, f"SELECT count(*) FROM silver WHERE {condition}"
    )
    assert late_df.count() == expected


def test_run_continuously_polls_for_files_and_ingests_new_months(
    spark, landing, lake, monkeypatch
):
    pending_tables = [JANUARY_TABLE, MARCH_TABLE]

    def write_next_landing_file(_):
        if not pending_tables:
            raise KeyboardInterrupt
        write_landing_file(landing, pending_tables.pop(0), [make_trip(cbd_fee=1)])

    with pytest.raises(NoLandingFilesError):
        arriving_bronze(spark, landing)
    monkeypatch.setattr(sinks, "sleep", write_next_landing_file)
    with pytest.raises(KeyboardInterrupt):
        sinks.run_continuously(
            lambda: rows.feed_bronze(lake, arriving_bronze(spark, landing)), 60
        )
    bronze_df = lake.streamed_rows("bronze").read().select("month", "cbd_fee")
    assert sorted(bronze_df.collect()) == [("01", None), ("03", 1.0)]


def test_small_state_store_uses_few_partitions_without_changing_session_config(
    spark, sample_dir, lake
):
    figures.feed_daily_revenue(lake, arriving_trips(spark, sample_dir))
    partitions = Path(lake.stream_checkpoint("daily_revenue")).glob("state/0/[0-9]*")
    assert len(list(partitions)) == figures.CALENDAR_PARTITIONS
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


@pytest.mark.parametrize(
    ("feed", "count"), [(rows.feed_distinct_trips, 5), (figures.feed_zone_demand, 20)]
)
def test_later_batches_do_not_read_or_rewrite_unaffected_partitions(
    spark, landing, lake, feed, count
):
    source_dir = Path(landing, "yellow_tripdata_2023-01.parquet")
    duplicate_trip = make_trip("2023-01-20 08:00")
    write_trips(
        source_dir / "part-0.parquet",
        [make_trip("2023-01-05 08:00"), duplicate_trip],
        JANUARY_TYPES,
    )
    feed(lake, arriving_trips(spark, landing))

    # Corrupt this partition on purpose: reading it would fail, and rewriting it would repair it.
    (partition_file,) = Path(lake.root).glob(
        "streams/*/rows/*=2023-01-05/**/part-*.parquet"
    )
    original_bytes = partition_file.read_bytes()
    partition_file.write_bytes(bytes(len(original_bytes)))
    for day in (21, 22, 23):
        trips = [make_trip(f"2023-01-{day} 08:00"), duplicate_trip]
        write_trips(source_dir / f"part-{day}.parquet", trips, JANUARY_TYPES)
    result_df = feed(lake, arriving_trips(spark, landing, files_per_batch=1))
    assert partition_file.read_bytes() == bytes(len(original_bytes))
    partition_file.write_bytes(original_bytes)
    assert result_df.count() == count


def test_second_landing_file_for_same_month_raises_error(spark, landing):
    write_landing_file(landing, JANUARY_TABLE, [make_trip()])
    write_trips(
        Path(landing, "yellow_tripdata_2023-01 (1).parquet"),
        [make_trip()],
        JANUARY_TYPES,
    )
    with pytest.raises(UnexpectedLandingFileError, match=r"\(1\)"):
        arriving_bronze(spark, landing)
