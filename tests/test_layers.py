"""Tests for overwrites, reporting and error handling in the bronze, silver and gold jobs."""

import logging
from datetime import date
from pathlib import Path

import pytest

from meterlake.layers import bronze, gold, silver
from meterlake.marts.breakdowns import build_service_mart
from meterlake.operators.expectations import ExpectationsFailed
from meterlake.quality import lineage
from meterlake.quality.table_tests import check_published_mart
from meterlake.quality.validity import build_quarantine
from meterlake.sources.deliveries import find_landing_files
from meterlake.sources.schemas import SchemaError
from meterlake.sources.tables import TableNotFoundError
from tests.builders import (
    FEBRUARY_TABLE,
    GREEN_TABLE,
    JANUARY_TABLE,
    TRIP_TABLES,
    write_landing_file,
    make_trip,
    write_trips,
)


@pytest.fixture
def loaded(spark, landing, lake):
    """Return a lake with four bronze trips: three valid (one from a reset clock), one invalid."""
    write_landing_file(
        landing,
        JANUARY_TABLE,
        [make_trip(), make_trip("2001-01-01 09:00"), make_trip(minutes=0)],
    )
    write_landing_file(landing, FEBRUARY_TABLE, [make_trip("2023-02-01 09:00")])
    bronze.load_bronze(lake, find_landing_files(spark, landing))
    return lake


def test_reload_overwrites_bronze_and_reports_row_counts(
    spark, landing, loaded, caplog
):
    initial_batch_ids = {row.batch_id for row in loaded.bronze.read().collect()}
    with caplog.at_level(logging.INFO, "meterlake"):
        counts = bronze.load_bronze(loaded, find_landing_files(spark, landing)[:1])
    rows = loaded.bronze.read().collect()
    assert [row.month for row in rows] == ["01"] * 3
    assert initial_batch_ids.isdisjoint(row.batch_id for row in rows)
    assert list(counts.values()) == [3]
    assert "Loaded 3 rows in total" in caplog.text


def test_load_without_landing_files_writes_nothing(loaded, caplog):
    assert bronze.load_bronze(loaded, []) == {}
    assert "No landing files match" in caplog.text
    assert loaded.bronze.read().count() == 4


def test_misnamed_file_is_loaded_and_flagged_in_audit(spark, landing, loaded):
    misnamed_path = Path(landing, "yellow_tripdata_2023-01 (1).parquet")
    write_trips(misnamed_path, [make_trip()], TRIP_TABLES[JANUARY_TABLE])
    bronze.load_bronze(loaded, find_landing_files(spark, landing))
    assert lineage.audit_loads(loaded.bronze.read()).collect() == [
        ("", "", 1, 1, 1),
        ("2023", "01", 3, 1, 0),
        ("2023", "02", 1, 1, 0),
        ("all", "all", 5, 3, 1),
    ]


def test_silver_is_partitioned_by_file_month_and_reports_quality_metrics(loaded):
    metrics = silver.build_silver(loaded)
    assert metrics == {
        "total_rows": 4,
        "valid_rows": 3,
        "invalid_rows": 1,
        "invalid_rate": 25.0,
    }
    partition_dirs = Path(loaded.silver.current().path).glob("year=2023/month=*")
    assert sorted(path.name for path in partition_dirs) == ["month=01", "month=02"]


def test_build_fails_when_upstream_layer_is_missing(lake):
    with pytest.raises(TableNotFoundError, match="bronze"):
        silver.build_silver(lake)
    with pytest.raises(TableNotFoundError, match="silver"):
        gold.build_daily_revenue(lake)


def test_daily_revenue_includes_all_years_and_logs_preview(loaded, caplog):
    silver.build_silver(loaded)
    with caplog.at_level(logging.INFO, "meterlake"):
        pickup_dates = [
            row.pickup_date for row in gold.build_daily_revenue(loaded).collect()
        ]
    assert pickup_dates == [date(2001, 1, 1), date(2023, 1, 10), date(2023, 2, 1)]
    assert "2001-01-01" in caplog.text


def test_publish_overwrites_catalog_table(spark, loaded):
    silver.build_silver(loaded)
    for year, day_count in [(2023, 2), (2001, 1)]:
        gold.publish_daily_revenue(loaded, year, gold.PUBLISHED_TABLE)
        assert spark.sql("SELECT count(*) FROM gold_daily_revenue").first() == (
            day_count,
        )
    assert spark.table(gold.STAGING_VIEW).dtypes == loaded.silver.read().dtypes
    assert spark.table(gold.STAGING_VIEW).count() == 4
    assert loaded.published_mart.read(version=1).count() == 2


def test_mart_checks_fail_on_duplicate_and_null_dates(spark, lake):
    values_sql = "(DATE '2023-01-01', 1), (DATE '2023-01-01', 2), (NULL, 3), (NULL, 4)"
    lake.published_mart.overwrite(
        spark.sql(f"VALUES {values_sql} AS (pickup_date, total_trips)")
    )
    with pytest.raises(ExpectationsFailed) as exc_info:
        check_published_mart(lake)
    message = "unique(pickup_date): 1 failures; not_null(pickup_date): 2 failures"
    assert str(exc_info.value) == message


def test_quarantine_keeps_all_columns_and_is_overwritten_on_rerun(loaded):
    trips_df = silver.to_silver(loaded.bronze.read())
    build_quarantine(loaded, trips_df)
    quarantine_df = build_quarantine(loaded, trips_df)
    assert quarantine_df.columns == [*trips_df.columns, "failed_rules"]
    assert [row.failed_rules for row in quarantine_df.collect()] == [
        "dropoff_after_pickup"
    ]


def test_shared_silver_table_keeps_service_specific_columns(lake, sample_dir):
    build_service_mart(lake, sample_dir)
    dtypes = dict(lake.silver_table("all_services").read().dtypes)
    assert [dtypes[name] for name in ("cbd_fee", "ehail_fee", "trip_type")] == [
        "double",
        "decimal(6,2)",
        "smallint",
    ]


def test_schema_error_names_service_and_missing_column(landing, lake):
    write_landing_file(landing, JANUARY_TABLE, [make_trip()])
    dtypes = {
        name: dtype
        for name, dtype in TRIP_TABLES[GREEN_TABLE].items()
        if name != "tip_amount"
    }
    write_trips(Path(landing, f"{GREEN_TABLE}.parquet"), [make_trip()], dtypes)
    with pytest.raises(SchemaError, match="green.*tip_amount"):
        build_service_mart(lake, landing)


def test_column_status_pairs_names_that_differ_by_case(spark, sample_dir):
    status_rows = lineage.column_status(spark, sample_dir).collect()
    common_columns = sorted(
        set(TRIP_TABLES[JANUARY_TABLE]) - {"airport_fee"} | {"cbd_fee"}
    )
    assert [row.columna for row in status_rows[: len(common_columns)]] == common_columns
    assert status_rows[0] == ("DOLocationID", True, True, "común", "double", None)
    differences = [
        ("airport_fee", False, True, "solo_en_bronze", "double", "Airport_fee"),
        ("batch_id", False, True, "solo_en_bronze", "string", None),
        ("ingestion_timestamp", False, True, "solo_en_bronze", "timestamp", None),
        ("month", False, True, "solo_en_bronze", "string", None),
        ("service_type", False, True, "solo_en_bronze", "string", None),
        ("source_file", False, True, "solo_en_bronze", "string", None),
        ("year", False, True, "solo_en_bronze", "string", None),
        ("Airport_fee", True, False, "solo_en_raw", None, "airport_fee"),
    ]
    assert status_rows[len(common_columns) :] == differences
    assert lineage.column_status_diff(spark, sample_dir).collect() == differences


def test_bronze_schema_lists_source_columns_before_lineage_columns(spark, sample_dir):
    columns = sorted(lineage.bronze_schema(spark, sample_dir).collect())
    expected_names = [*TRIP_TABLES[JANUARY_TABLE], "cbd_fee", *bronze.LINEAGE_COLUMNS]
    assert [column[:2] for column in columns] == list(
        enumerate(expected_names, start=1)
    )
    assert {row.dtype for row in columns} == {
        "double",
        "string",
        "timestamp",
        "timestamp_ntz",
    }
    assert {row.column_name for row in columns if not row.nullable} == {"year", "month"}
