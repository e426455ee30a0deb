"""Tests for table scans during lake loads and migrations, and the load ledger that avoids rescans."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from meterlake.layers.bronze import load_bronze
from meterlake.layers.gold import daily_revenue, publish_daily_revenue
from meterlake.layers.silver import build_silver, filter_valid_trips
from meterlake.maintenance.formats import ConversionMismatchError, migrate_lake
from meterlake.maintenance.reissues import replace_month
from meterlake.plans import increments
from meterlake.plans.increments import extend_layers
from meterlake.sources.deliveries import LandingFile
from meterlake.sources.lake import FILE_MONTH_COLUMNS, Lake
from meterlake.sources.tables import VersionedTable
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
from tests.comparing import assert_same_table
from tests.scans import filter_scans_by_table, recorded_scans


@pytest.fixture
def orc(lake):
    return Lake(lake.spark, f"{lake.root}-orc", "orc")


@pytest.fixture
def deliveries(landing):
    """Three monthly files: one with duplicates and an all-null row, one empty, one with a late trip."""
    trips_by_table = {
        JANUARY_TABLE: [make_trip(), make_trip(), {}],
        FEBRUARY_TABLE: [],
        MARCH_TABLE: [make_trip(cbd_fee=1)],
    }
    return [
        LandingFile.at(str(write_landing_file(landing, table, trips)))
        for table, trips in trips_by_table.items()
    ]


def assert_consistent(lake):
    """Assert that recorded loads match the lineage columns and the mart matches a full rebuild."""
    latest_ingestion = F.unix_micros(F.max("ingestion_timestamp"))
    for table in (lake.bronze.current(), lake.silver.current()):
        monthly_stats = (
            table.read()
            .groupBy(*FILE_MONTH_COLUMNS)
            .agg(latest_ingestion, F.count("*"))
            .collect()
        )
        loads = [
            (*month, *load)
            for month, load in increments._get_latest_loads(table).items()
            if load.rows
        ]
        assert sorted(loads) == sorted(monthly_stats)
    rebuilt_df = daily_revenue(filter_valid_trips(lake.silver.read(), 2023))
    assert_same_table(lake.published_mart.read(), rebuilt_df.toArrow())


def test_load_scans_each_layer_once(lake, deliveries):
    for landing_files in (deliveries[:1], deliveries):
        with recorded_scans() as scans:
            extend_layers(lake, landing_files)
        assert [
            len(filter_scans_by_table(scans, table))
            for table in (lake.bronze, lake.silver)
        ] == [1, 1]
    assert_consistent(lake)


def test_migration_scans_each_table_once_and_next_load_prunes_partitions(
    lake, orc, deliveries
):
    extend_layers(lake, deliveries[:2])
    with recorded_scans() as scans:
        migrate_lake(lake, orc)
    for scanned_lake in (lake, orc):
        layers = (scanned_lake.bronze, scanned_lake.silver, scanned_lake.published_mart)
        assert [len(filter_scans_by_table(scans, table)) for table in layers] == [
            1,
            1,
            1,
        ]

    with recorded_scans() as scans:
        mart_df = extend_layers(orc, deliveries)
    [bronze_scan], [silver_scan] = filter_scans_by_table(
        scans, orc.bronze
    ), filter_scans_by_table(scans, orc.silver)
    assert "2023-03" in bronze_scan.partition_filters
    assert (
        "NOT" in silver_scan.partition_filters
        and "2023-01" in silver_scan.partition_filters
    )
    assert mart_df.first().total_trips == 3
    assert_consistent(orc)


def test_migration_fails_if_duplicate_rows_are_dropped(
    lake, orc, deliveries, monkeypatch
):
    extend_layers(lake, deliveries[:1])
    original_overwrite = VersionedTable.overwrite

    def overwrite_deduplicated(table, df):
        original_overwrite(table, df.distinct())

    monkeypatch.setattr(VersionedTable, "overwrite", overwrite_deduplicated)
    with pytest.raises(ConversionMismatchError, match="bronze"):
        migrate_lake(lake, orc)


def test_month_replaced_before_migration_is_reaggregated(
    lake, orc, deliveries, landing
):
    write_landing_file(landing, FEBRUARY_TABLE, [make_trip()])
    extend_layers(lake, deliveries)
    replace_month(
        lake,
        LandingFile.at(
            str(write_landing_file(landing, REISSUE_TABLE, [make_trip()] * 5))
        ),
    )
    migrate_lake(lake, orc)
    assert extend_layers(orc, deliveries).first().total_trips == 8
    assert_consistent(orc)


def test_lake_without_ledger_supports_migration_and_incremental_load(
    lake, orc, deliveries
):
    load_bronze(lake, deliveries[:2])
    build_silver(lake)
    publish_daily_revenue(lake)
    migrate_lake(lake, orc)
    assert extend_layers(orc, deliveries).first().total_trips == 3
    assert_consistent(orc)


def test_loads_files_with_shared_or_missing_month(lake, deliveries, landing):
    extend_layers(lake, deliveries[:1])
    for name in (
        "yellow_tripdata_2023-01.parquet",
        "yellow_tripdata_2023-late.parquet",
    ):
        path = write_trips(Path(landing, name), [make_trip()], JANUARY_TYPES)
        deliveries.append(LandingFile.at(str(path)))
    assert extend_layers(lake, deliveries).first().total_trips == 5
    assert_consistent(lake)
