"""Tests for the physical plan properties that jobs rely on to scale to large inputs."""

import contextlib
import io
import re

import pytest

from meterlake.estimates import columns
from meterlake.landing import completeness, drift
from meterlake.layers import bronze, gold, silver
from meterlake.maintenance import duplicates, reissues
from meterlake.marts import periods, restatements, traffic
from meterlake.models import fares
from meterlake.quality import lineage, plausibility, table_tests, validity, volumes
from meterlake.session import temporary_settings
from meterlake.sources import zones
from tests.builders import JANUARY_TABLE, NAN, write_landing_file, make_trip


def explain_plan(df):
    with contextlib.redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def get_plan_operators(df):
    """Return the physical plan's operator names, children before parents."""
    return re.findall(r"^\(\d+\) (\w+)", explain_plan(df), re.MULTILINE)


def get_scan_property(df, name):
    return re.findall(rf"^{name}: (.*)", explain_plan(df), re.MULTILINE)


def test_landing_to_silver_has_no_shuffle(spark, sample_dir):
    assert "Exchange" not in get_plan_operators(
        silver.read_landing_trips(spark, sample_dir)
    )


def test_landing_reports_push_down_year_filter_and_prune_columns(spark, sample_dir):
    trend_df = periods.revenue_trend(spark, sample_dir)
    filters = get_scan_property(trend_df, "PushedFilters")
    schemas = get_scan_property(trend_df, "ReadSchema")
    assert len(filters) == 3
    assert all(
        "GreaterThanOrEqual(tpep_pickup_datetime,2023-01-01" in pushed_filters
        for pushed_filters in filters
    )
    assert all(
        "LessThan(tpep_pickup_datetime,2024-01-01T00:00)" in pushed_filters
        for pushed_filters in filters
    )
    assert not any(
        "tip_amount" in schema or "store_and_fwd_flag" in schema for schema in schemas
    )


def test_parquet_pushdown_keeps_valid_trip_with_nan_fare(spark, landing):
    write_landing_file(
        landing,
        JANUARY_TABLE,
        [make_trip(fare_amount=-1.0), make_trip(fare_amount=NAN)],
    )
    assert silver.read_reporting_trips(spark, landing).count() == 1


def test_mart_reads_eight_silver_columns_and_shuffles_once(spark, sample_dir):
    silver_df = gold.scratch_lake_with_silver(spark, sample_dir).silver.read()
    mart_df = gold.daily_revenue(silver.filter_valid_trips(silver_df, 2023))
    [pushed_filters], [schema] = get_scan_property(
        mart_df, "PushedFilters"
    ), get_scan_property(mart_df, "ReadSchema")
    assert "EqualTo(is_valid_trip,true)" in pushed_filters
    assert "GreaterThanOrEqual(pickup_date,2023-01-01)" in pushed_filters
    assert schema.count(":") == 8
    assert get_plan_operators(mart_df).count("Exchange") == 1


def test_bronze_month_filter_prunes_partitions(spark, sample_dir):
    february_df = lineage.file_month(bronze.bronze_ingest(spark, sample_dir), 2023, 2)
    [partition_filters] = get_scan_property(february_df, "PartitionFilters")
    assert re.search(r"month#\d+.*= 02", partition_filters)


@pytest.mark.parametrize(
    ("limit", "join"), [(10**6, "BroadcastHashJoin"), (10, "SortMergeJoin")]
)
def test_zone_join_strategy_depends_on_lookup_size(
    spark, sample_dir, monkeypatch, limit, join
):
    monkeypatch.setattr(zones, "BROADCAST_BYTES_LIMIT", limit)
    trips_df = silver.read_landing_trips(spark, sample_dir)
    zones_df = zones.read_zones(spark, sample_dir)
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert join in get_plan_operators(zones.with_pickup_borough(trips_df, zones_df))


def test_deduplication_aggregates_before_shuffle(spark, sample_dir):
    operators = get_plan_operators(
        duplicates.get_earliest_trip_records(
            silver.read_landing_trips(spark, sample_dir)
        )
    )
    assert operators.count("Exchange") == 1
    assert operators[operators.index("Exchange") - 1].endswith("Aggregate")


@pytest.mark.parametrize(
    "query",
    [
        columns.approx_column_cardinality,
        columns.approx_daily_quantiles,
        completeness.landing_fetch_plan,
        completeness.landing_gaps,
        completeness.landing_timeliness,
        drift.bronze_merged_schema,
        fares.daily_fare_index,
        fares.fare_model,
        periods.kpi_rollup,
        periods.revenue_trend,
        plausibility.fare_total_mismatch,
        plausibility.partition_contamination,
        plausibility.trip_key_duplicates,
        reissues.reissue_corrections,
        restatements.revenue_bridge,
        restatements.reversal_netting,
        table_tests.silver_column_tests,
        traffic.top_routes,
        traffic.trips_in_progress,
        traffic.zone_flow_imbalance,
        validity.anomaly_impact,
        validity.invalid_reasons,
        validity.quality_report,
        validity.vendor_daily_quality,
        volumes.daily_volume_alerts,
        volumes.late_arrival_profile,
    ],
)
def test_report_scans_once_and_aggregates_before_any_shuffle_or_join(
    spark, sample_dir, query
):
    report_df = query(spark, sample_dir)
    scanned_paths = [
        path
        for path in get_scan_property(report_df, "Location")
        if "taxi_zones" not in path
    ]
    assert len(scanned_paths) == len(set(scanned_paths))
    operators = get_plan_operators(report_df)
    before_shuffle = operators[: operators.index("Exchange")]
    assert before_shuffle[-1].endswith("Aggregate")
    assert not any(re.search("Join|Window", operator) for operator in before_shuffle)
    assert not any(
        re.search("Cartesian|NestedLoop|Python|Pandas|Arrow", operator)
        for operator in operators
    )
