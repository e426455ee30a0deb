"""Tests for incremental loads, partition overwrites and file rewrites, including crash recovery."""

import math
from datetime import date, datetime, timedelta
from itertools import pairwise
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from meterlake.layers.bronze import append_bronze, load_bronze
from meterlake.layers.silver import read_landing_trips
from meterlake.maintenance import (
    duplicates,
    formats,
    incremental,
    layout,
    recalls,
    reissues,
)
from meterlake.marts.star import trip_facts
from meterlake.plans.increments import extend_layers
from meterlake.sources import storage
from meterlake.sources.deliveries import LandingFile, find_landing_files
from meterlake.sources.lake import Lake, LakeMismatchError
from meterlake.sources.tables import VersionedTable
from tests.builders import (
    FEBRUARY_TABLE,
    GREEN_TABLE,
    JANUARY_TABLE,
    JANUARY_TYPES,
    MARCH_TABLE,
    REISSUE_TABLE,
    write_landing_file,
    make_trip,
    write_trips,
)
from tests.comparing import assert_same_table


def list_data_files(table, month):
    return set(Path(table.path, "year=2023", f"month={month}").rglob("part-*.parquet"))


def make_landing_file(landing, table, trips):
    return LandingFile.at(str(write_landing_file(landing, table, trips)))


def stop(*_, **__):
    raise OSError("stopped")


def test_append_preserves_existing_partitions_and_evolves_schema(spark, landing, lake):
    load_bronze(
        lake, [make_landing_file(landing, JANUARY_TABLE, [make_trip(airport_fee=1.0)])]
    )
    january_files = list_data_files(lake.bronze.current(), "01")
    write_landing_file(landing, MARCH_TABLE, [make_trip(airport_fee=2.0, cbd_fee=3)])
    assert list(append_bronze(lake, find_landing_files(spark, landing)).values()) == [1]
    assert append_bronze(lake, find_landing_files(spark, landing)) == {}
    assert list_data_files(lake.bronze.current(), "01") == january_files
    fees_df = lake.bronze.read().select("month", "airport_fee", "cbd_fee")
    assert sorted(fees_df.collect()) == [("01", 1.0, None), ("03", 2.0, 3.0)]


def test_append_retry_is_idempotent_after_receipt_write_failure(
    landing, lake, monkeypatch
):
    landing_files = [
        make_landing_file(landing, table, [make_trip(), make_trip()])
        for table in (JANUARY_TABLE, FEBRUARY_TABLE)
    ]
    append_bronze(lake, landing_files[:1])
    original_write_record = storage.write_record

    def fail_on_receipt_write(spark, path, record):
        (stop if "/_receipts/" in path else original_write_record)(spark, path, record)

    with monkeypatch.context() as patcher, pytest.raises(OSError, match="stopped"):
        patcher.setattr(storage, "write_record", fail_on_receipt_write)
        append_bronze(lake, landing_files)
    assert lake.bronze.read().count() == 4
    assert append_bronze(lake, landing_files) == {landing_files[1]: 2}
    assert lake.bronze.read().count() == 4


@pytest.mark.parametrize("tips", [[5.0, 6.0], []])
def test_replace_month_is_idempotent_and_preserves_other_partitions(
    spark, landing, lake, tips
):
    write_landing_file(
        landing, JANUARY_TABLE, [make_trip("2023-02-01 00:10", tip_amount=1.0)]
    )
    write_landing_file(
        landing,
        FEBRUARY_TABLE,
        [make_trip("2023-02-05 10:00"), make_trip("2005-06-01 10:00")],
    )
    lake.silver.overwrite(read_landing_trips(spark, landing))
    january_files = list_data_files(lake.silver.current(), "01")
    reissue = make_landing_file(
        landing, REISSUE_TABLE, [make_trip(tip_amount=tip) for tip in tips]
    )
    for _ in range(2):
        reissues.replace_month(lake, reissue)
    silver_rows = sorted(lake.silver.read().select("month", "tip_amount").collect())
    assert silver_rows == [("01", 1.0), *(("02", tip) for tip in tips)]
    assert list_data_files(lake.silver.current(), "01") == january_files


def get_trips_per_day(lake):
    return dict(
        lake.incremental_mart.read().select("pickup_date", "total_trips").collect()
    )


def test_incremental_mart_reflects_late_arriving_and_deleted_trips(
    landing, lake, monkeypatch
):
    january_file = make_landing_file(
        landing,
        JANUARY_TABLE,
        [make_trip("2023-01-10 08:00"), make_trip("2023-01-31 08:00")],
    )
    february_file = make_landing_file(
        landing,
        FEBRUARY_TABLE,
        [make_trip("2023-01-31 09:00"), make_trip("2005-06-01 09:00")],
    )
    for landing_file in (january_file, february_file, february_file):
        incremental.apply_deliveries(lake, [landing_file])
    assert get_trips_per_day(lake) == {
        date(2005, 6, 1): 1,
        date(2023, 1, 10): 1,
        date(2023, 1, 31): 2,
    }

    reissue = make_landing_file(landing, REISSUE_TABLE, [make_trip("2023-02-02 09:00")])
    with monkeypatch.context() as patcher, pytest.raises(OSError, match="stopped"):
        patcher.setattr(incremental, "merge_into", stop)
        incremental.apply_deliveries(lake, [reissue])
    incremental.apply_deliveries(lake, [reissue])
    assert get_trips_per_day(lake) == {
        date(2023, 1, 10): 1,
        date(2023, 1, 31): 1,
        date(2023, 2, 2): 1,
    }


def test_incremental_load_does_not_recompute_unaffected_days(landing, lake):
    incremental.apply_deliveries(
        lake,
        [make_landing_file(landing, JANUARY_TABLE, [make_trip("2023-01-10 08:00")])],
    )
    lake.incremental_mart.overwrite(
        lake.incremental_mart.read().replace(1, 77, "total_trips")
    )
    incremental.apply_deliveries(
        lake,
        [make_landing_file(landing, FEBRUARY_TABLE, [make_trip("2023-02-02 08:00")])],
    )
    assert get_trips_per_day(lake) == {date(2023, 1, 10): 77, date(2023, 2, 2): 1}


def test_deduplication_keeps_whole_row_from_earliest_file(spark, landing, lake):
    write_landing_file(
        landing,
        JANUARY_TABLE,
        [make_trip(tip_amount=9.0, extra=1.0), make_trip(tip_amount=8.0, extra=2.0)],
    )
    write_landing_file(landing, FEBRUARY_TABLE, [make_trip(tip_amount=0.0, extra=0.0)])
    trips_df = read_landing_trips(spark, landing)
    deduplicated_df = duplicates.build_deduplicated(lake, trips_df)
    [row] = deduplicated_df.collect()
    assert deduplicated_df.columns == [*trips_df.columns, "copies"]
    assert (row.month, row.copies) == ("01", 3)
    assert (row.tip_amount, row.extra) in [(9.0, 1.0), (8.0, 2.0)]


@pytest.mark.parametrize("bitmap_words", [1, 1000])
def test_bitmap_prefilter_does_not_change_deduplication_result(
    spark, awkward_dir, bitmap_words
):
    trips_df = storage.checkpoint_dataframe(read_landing_trips(spark, awkward_dir))
    expected = duplicates.get_earliest_trip_records(trips_df).toArrow()
    assert_same_table(duplicates.deduplicate_trips(trips_df, bitmap_words), expected)


def test_deduplication_treats_zero_and_negative_zero_as_equal(spark, landing):
    write_landing_file(
        landing,
        JANUARY_TABLE,
        [make_trip(total_amount=0.0), make_trip(total_amount=-0.0), make_trip()],
    )
    deduplicated_df = duplicates.deduplicate_trips(
        read_landing_trips(spark, landing), 1000
    )
    assert sorted(row.copies for row in deduplicated_df.collect()) == [1, 2]


@pytest.fixture
def fragmented(spark, landing, lake):
    """Return a silver table split across many small files.

    January is skewed: a third of its rows share one pickup time and a sixth have a null one.
    """
    hourly_trips = [
        make_trip(datetime(2023, 1, 1) + timedelta(hours=hour)) for hour in range(300)
    ]
    write_landing_file(
        landing,
        JANUARY_TABLE,
        hourly_trips
        + [make_trip()] * 200
        + [make_trip(tpep_pickup_datetime=None)] * 100,
    )
    write_landing_file(landing, FEBRUARY_TABLE, hourly_trips[:100])
    write_landing_file(landing, MARCH_TABLE, hourly_trips[:101])
    lake.silver.overwrite(read_landing_trips(spark, landing).repartition(12))
    return lake.silver


def test_compaction_bounds_file_count_and_size_and_sorts_by_pickup(fragmented):
    original_df = storage.checkpoint_dataframe(fragmented.read())
    report = {
        row.month: row
        for row in layout.compact(fragmented, rows_per_file=100).collect()
    }
    assert fragmented.read().exceptAll(original_df).isEmpty()
    for month, row_count in {"01": 600, "02": 100, "03": 101}.items():
        pickups_per_file = [
            pq.ParquetFile(path)
            .read()["pickup_datetime"]
            .fill_null(datetime.min)
            .to_pylist()
            for path in list_data_files(fragmented.current(), month)
        ]
        min_files = math.ceil(row_count / 100)
        assert min_files <= len(pickups_per_file) <= 2 * min_files - 1
        assert all(
            0 < len(pickups) <= 100 and pickups == sorted(pickups)
            for pickups in pickups_per_file
        )
        pickup_ranges = sorted(
            (pickups[0], pickups[-1]) for pickups in pickups_per_file
        )
        assert all(earlier[1] <= later[0] for earlier, later in pairwise(pickup_ranges))
        assert (report[month].row_count, report[month].files_after) == (
            row_count,
            len(pickups_per_file),
        )
        assert report[month].files_before == 12


def test_failed_compaction_leaves_table_unchanged(fragmented, monkeypatch):
    original_files = list_data_files(fragmented.current(), "01")
    with monkeypatch.context() as patcher, pytest.raises(OSError, match="stopped"):
        patcher.setattr(storage, "write_record", stop)
        layout.compact(fragmented)
    assert list_data_files(fragmented.current(), "01") == original_files
    assert fragmented.read().count() == 801
    layout.compact(fragmented)
    assert fragmented.read().count() == 801


def test_compaction_rewrites_only_fragmented_partitions_and_avoids_small_files(
    fragmented,
):
    layout.compact(fragmented, rows_per_file=100)
    table = fragmented.current()
    compacted_files = {
        month: list_data_files(table, month) for month in ("01", "02", "03")
    }
    assert min(pq.read_metadata(path).num_rows for path in compacted_files["01"]) > 25

    table.replace_partitions(table.read().filter("month = '02'").repartition(5))
    for files_before in (5, 1):
        report = {
            row.month: row
            for row in layout.compact(fragmented, rows_per_file=100).collect()
        }
        assert (report["02"].files_before, report["02"].files_after) == (
            files_before,
            1,
        )
        assert (list_data_files(table, "02") == compacted_files["02"]) == (
            files_before == 1
        )
        compacted_files["02"] = list_data_files(table, "02")
        assert all(
            list_data_files(table, month) == files
            for month, files in compacted_files.items()
        )


def test_compaction_recovers_partition_left_in_staging_after_crash(fragmented):
    # Simulate Spark crashing after deleting a partition but before moving its replacement in.
    table_dir = Path(fragmented.current().path)
    staging_dir = table_dir / ".spark-staging-stopped"
    (staging_dir / "year=2023").mkdir(parents=True)
    (staging_dir / "_SUCCESS").touch()
    (table_dir / "year=2023/month=02").rename(staging_dir / "year=2023/month=02")
    layout.compact(fragmented)
    assert fragmented.read().count() == 801


def test_mismatched_service_or_year_is_rejected_without_data_loss(spark, landing, lake):
    yellow_file = make_landing_file(landing, JANUARY_TABLE, [make_trip()])
    green_file = make_landing_file(landing, GREEN_TABLE, [make_trip()] * 2)
    lake.silver.overwrite(read_landing_trips(spark, landing))
    with pytest.raises(LakeMismatchError, match="green and yellow"):
        reissues.replace_month(lake, green_file)
    load_bronze(lake, [yellow_file])
    for load in (load_bronze, append_bronze, incremental.apply_deliveries):
        with pytest.raises(LakeMismatchError, match="green and yellow"):
            load(lake, [green_file])
    next_year_path = Path(landing, "yellow_tripdata_2024-01.parquet")
    write_trips(next_year_path, [make_trip()] * 2, JANUARY_TYPES)
    with pytest.raises(LakeMismatchError, match="erase 2023"):
        load_bronze(lake, [LandingFile.at(str(next_year_path))])
    assert (lake.bronze.read().count(), lake.silver.read().count()) == (1, 1)


def test_failed_reload_leaves_bronze_readable(landing, lake):
    january_file = make_landing_file(landing, JANUARY_TABLE, [make_trip()])
    load_bronze(lake, [january_file])
    # Corrupt the data but keep the Parquet footer intact, so the load fails only during the write.
    content = Path(january_file.path).read_bytes()
    Path(january_file.path).write_bytes(content[:4] + b"\xff" * 200 + content[204:])
    with pytest.raises((PySparkException, Py4JJavaError)):
        load_bronze(lake, [january_file])
    assert lake.bronze.read().count() == 1


def test_recall_deletes_only_rows_from_recalled_part_files(spark, landing, lake):
    january_dir = Path(landing, "odd depot é", "yellow_tripdata_2023-01.parquet")
    for name, total in [("good", 1.0), ("faulty", 20.0)]:
        write_trips(
            january_dir / f"{name}.parquet",
            [make_trip(total_amount=total)],
            JANUARY_TYPES,
        )
    february_file = make_landing_file(
        landing, FEBRUARY_TABLE, [make_trip(total_amount=300.0)]
    )
    landing_files = [LandingFile.at(str(january_dir)), february_file]
    extend_layers(lake, landing_files)
    unaffected_files = list_data_files(lake.silver.current(), "02")

    assert (
        recalls.recall_files(lake, [str(january_dir / "faulty.parquet")])
        .first()
        .total_revenue
        == 301
    )
    files_after_recall = set(lake.silver.read().inputFiles())
    assert (
        recalls.recall_files(lake, [str(january_dir / "faulty.parquet")])
        .first()
        .total_revenue
        == 301
    )
    assert set(lake.silver.read().inputFiles()) == files_after_recall
    assert list_data_files(lake.silver.current(), "02") == unaffected_files

    assert recalls.recall_files(lake, [february_file.path]).first().total_revenue == 1
    assert extend_layers(lake, landing_files).first().total_revenue == 1
    assert [Path(row.source_file).name for row in lake.bronze.read().collect()] == [
        "good.parquet"
    ]


def test_migration_is_validated_and_later_writes_use_new_format(
    landing, lake, monkeypatch
):
    landing_files = [
        make_landing_file(landing, table, [make_trip(), make_trip()])
        for table in (JANUARY_TABLE, MARCH_TABLE)
    ]
    extend_layers(lake, landing_files[:1])
    orc_lake = Lake(lake.spark, f"{lake.root}-orc", "orc")
    original_overwrite = VersionedTable.overwrite

    def overwrite_with_corrupt_values(table, df):
        original_overwrite(table, df.replace(2.0, 2.5))

    with monkeypatch.context() as patcher, pytest.raises(
        formats.ConversionMismatchError
    ):
        patcher.setattr(VersionedTable, "overwrite", overwrite_with_corrupt_values)
        formats.migrate_lake(lake, orc_lake)

    formats.migrate_lake(lake, orc_lake)
    assert list(append_bronze(orc_lake, landing_files)) == landing_files[1:]
    assert extend_layers(orc_lake, landing_files).first().total_trips == 4
    assert {
        row.files_after
        for row in layout.compact(orc_lake.silver, rows_per_file=1).collect()
    } == {2}
    assert {path.suffix for path in Path(orc_lake.root).rglob("part-*")} == {".orc"}
    assert lake.published_mart.read().first().total_trips == 2


def test_trip_keys_are_unique_for_duplicates_and_stable_across_loads(spark, landing):
    def get_trip_keys():
        return [
            row.trip_key
            for row in trip_facts(read_landing_trips(spark, landing)).collect()
        ]

    trips = [make_trip(), make_trip(), make_trip(tip_amount=None), make_trip(extra=1.0)]
    write_landing_file(landing, JANUARY_TABLE, trips)
    initial_keys = get_trip_keys()
    write_landing_file(landing, JANUARY_TABLE, trips[::-1])
    write_landing_file(landing, MARCH_TABLE, [make_trip(cbd_fee=1)])
    assert len(set(initial_keys)) == 4
    assert set(initial_keys) < set(get_trip_keys())
