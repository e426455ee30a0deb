"""Registry of the reports available from the CLI, and their input datasets."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from meterlake.estimates import columns, routes
from meterlake.landing import completeness, drift, inspection, transfers
from meterlake.layers.bronze import to_bronze
from meterlake.layers.gold import first_days
from meterlake.layers.silver import read_delivery_trips, filter_valid_trips
from meterlake.marts import breakdowns, periods, restatements, traffic
from meterlake.models import (
    anomalies,
    clocks,
    demand,
    detours,
    fares,
    flows,
    predictions,
)
from meterlake.quality import (
    distributions,
    lineage,
    plausibility,
    table_tests,
    validity,
    volumes,
)
from meterlake.serving import dashboard
from meterlake.sources.deliveries import (
    LandingFile,
    read_landing_files,
    get_reporting_period,
    require_landing_files,
)
from meterlake.sources.lake import Lake
from meterlake.sources.tables import DEFAULT_FORMAT
from meterlake.sources.zones import read_zones


class MissingOption(ValueError):
    """Raised when a job requires a path option that was not provided."""


@dataclass
class Inputs:
    """Lazily loaded job inputs. Only the paths that a job actually uses are required."""

    spark: SparkSession
    service: str
    year: int
    months: Sequence[int]
    landing_dir: str | None = None
    lake_root: str | None = None
    listing_path: str | None = None
    table_format: str = DEFAULT_FORMAT

    @property
    def landing(self) -> str:
        """The landing directory."""
        if self.landing_dir is None:
            raise MissingOption("This job needs --landing")
        return self.landing_dir

    @property
    def lake(self) -> Lake:
        """The data lake at ``lake_root``."""
        if self.lake_root is None:
            raise MissingOption("This job needs --lake")
        return Lake(self.spark, self.lake_root, self.table_format)

    @property
    def selection(self) -> tuple[str, str, int]:
        """The landing directory, service and year used to select the monthly files."""
        return self.landing, self.service, self.year

    @property
    def last_month(self) -> int:
        """The latest month expected in the landing directory."""
        return max(self.months)

    @property
    def period(self) -> tuple[date, date]:
        """The start date (inclusive) and end date (exclusive) of ``months``."""
        return get_reporting_period(self.year, self.months)

    @cached_property
    def deliveries(self) -> list[LandingFile]:
        """The monthly landing files for the selected service and year."""
        return require_landing_files(self.spark, *self.selection)

    @cached_property
    def files(self) -> dict[LandingFile, DataFrame]:
        """The raw DataFrame for each landing file."""
        return read_landing_files(self.spark, self.deliveries)

    @cached_property
    def listing(self) -> DataFrame:
        """The file listing, read from ``listing_path`` if set, otherwise built from landing."""
        if self.listing_path:
            return self.spark.read.parquet(self.listing_path)
        return transfers.build_file_listing(self.spark, self.landing)

    @cached_property
    def zones(self) -> DataFrame:
        """The zone lookup table from the landing directory."""
        return read_zones(self.spark, self.landing)

    @cached_property
    def silver(self) -> DataFrame:
        """Silver rows, read from the lake if configured, otherwise built from the landing files."""
        if self.lake_root:
            return self.lake.silver.read()
        return read_delivery_trips(self.spark, self.deliveries)

    @cached_property
    def silver_of_year(self) -> DataFrame:
        """Silver rows from the selected year's files, for reports based on file month."""
        return self.silver.filter(f"year = '{self.year:04d}'")

    @cached_property
    def trips(self) -> DataFrame:
        """Valid trips with a pickup date in the selected year."""
        return filter_valid_trips(self.silver, self.year)

    @cached_property
    def positioned(self) -> DataFrame:
        """Silver rows built from the landing files, with each row's position in its source file."""
        return clocks.read_trips_with_position(self.spark, self.deliveries)

    @cached_property
    def mart(self) -> DataFrame:
        """The published daily mart."""
        return self.lake.published_mart.read()


Report = Callable[[Inputs], DataFrame]


def _bind_inputs(func: Callable[..., DataFrame], *input_names: str) -> Report:
    """Build a report that calls ``func`` with the named :class:`Inputs` attributes."""
    return lambda inputs: func(*(getattr(inputs, name) for name in input_names))


def _column_status(inputs: Inputs, only_differences: bool = False) -> DataFrame:
    latest_file_df = inputs.files[inputs.deliveries[-1]]
    return lineage.compare_columns(
        latest_file_df, inputs.lake.bronze.read(), only_differences
    )


def _reconciliation(inputs: Inputs) -> DataFrame:
    landing_df = to_bronze(inputs.spark, inputs.deliveries)
    return table_tests.reconcile_layers(landing_df, inputs.lake, inputs.year)


def _distribution_shift(inputs: Inputs) -> DataFrame:
    months = [f"{month:02d}" for month in inputs.months]
    return distributions.measure_shifts(inputs.silver_of_year, months)


def _trips_in_progress(inputs: Inputs) -> DataFrame:
    return traffic.count_active_trips(filter_valid_trips(inputs.silver), *inputs.period)


def _distinct_routes(inputs: Inputs) -> DataFrame:
    return routes.estimate_routes(routes.read_route_summaries(inputs.lake))


def _cash_model(inputs: Inputs) -> DataFrame:
    splits = predictions.split_at_month(inputs.silver_of_year, inputs.last_month)
    return predictions.predict_cash(*splits, inputs.zones)


def _duration_model(inputs: Inputs) -> DataFrame:
    splits = predictions.split_at_month(inputs.silver_of_year, inputs.last_month)
    return predictions.predict_durations(*splits)


def _forecast(inputs: Inputs) -> DataFrame:
    start_date = inputs.period[1] - timedelta(demand.FORECAST_DAYS)
    return demand.forecast_pickups(inputs.trips, inputs.zones, start_date)


def _anomaly_scores(inputs: Inputs) -> DataFrame:
    return anomalies.score_trips(inputs.silver, anomalies.fit_baselines(inputs.silver))


REPORTS: dict[str, Report] = {
    "landing_inventory": lambda inputs: inputs.listing,
    "landing_manifest": _bind_inputs(
        completeness.classify_files, "listing", "service", "year"
    ),
    "landing_gaps": _bind_inputs(
        completeness.find_gaps, "listing", "year", "last_month"
    ),
    "landing_admission": _bind_inputs(completeness.admit_files, "listing"),
    "landing_timeliness": _bind_inputs(completeness.measure_timeliness, "listing"),
    "schema_drift": _bind_inputs(drift.drifting_columns, "listing", "service", "year"),
    "schema_drift_detail": _bind_inputs(
        drift.drifting_types_by_file, "listing", "service", "year"
    ),
    "case_collisions": _bind_inputs(
        drift.respelled_columns, "listing", "service", "year"
    ),
    "bronze_merged_schema": _bind_inputs(
        drift.merge_schemas, "listing", "service", "year"
    ),
    "schema_change_log": _bind_inputs(drift.trace_schema_changes, "listing"),
    "landing_shape": _bind_inputs(inspection.measure_shapes, "files"),
    "landing_sample": _bind_inputs(inspection.draw_sample, "files"),
    "non_null_profile": _bind_inputs(inspection.count_filled, "files"),
    "dtype_matrix": _bind_inputs(inspection.compare_types, "files"),
    "bronze_schema": lambda inputs: lineage.list_columns(inputs.lake.bronze.read()),
    "bronze_load_audit": lambda inputs: lineage.audit_loads(inputs.lake.bronze.read()),
    "column_status": _column_status,
    "column_status_diff": lambda inputs: _column_status(inputs, only_differences=True),
    "quality_report": _bind_inputs(validity.summarize_quality, "silver"),
    "invalid_reasons": _bind_inputs(validity.count_rule_failures, "silver_of_year"),
    "anomaly_impact": _bind_inputs(validity.measure_anomaly_impact, "silver", "year"),
    "vendor_daily_quality": _bind_inputs(validity.rate_vendors, "silver"),
    "implausible_valid_trips": _bind_inputs(
        plausibility.flag_implausible, "silver_of_year"
    ),
    "partition_contamination": _bind_inputs(
        plausibility.measure_contamination, "silver", "year"
    ),
    "fare_total_mismatch": _bind_inputs(plausibility.check_totals, "silver_of_year"),
    "trip_key_duplicates": _bind_inputs(
        plausibility.find_repeated_keys, "silver_of_year"
    ),
    "silver_column_tests": _bind_inputs(
        table_tests.check_silver_columns, "silver", "zones"
    ),
    "layer_reconciliation": _reconciliation,
    "fare_distribution_shift": _distribution_shift,
    "late_arrival_profile": _bind_inputs(volumes.profile_lateness, "silver"),
    "daily_volume_alerts": lambda inputs: volumes.monitor_daily_volumes(
        inputs.trips, *inputs.period
    ),
    "mart_preview": _bind_inputs(first_days, "mart"),
    "dashboard_kpis": _bind_inputs(dashboard.headline_figures, "mart"),
    "dashboard_revenue_series": _bind_inputs(dashboard.revenue_series, "mart"),
    "dashboard_payment_shares": _bind_inputs(dashboard.payment_shares, "mart"),
    "dashboard_detail_table": _bind_inputs(dashboard.detail_table, "mart"),
    "kpi_rollup": _bind_inputs(periods.roll_up, "trips"),
    "revenue_trend": _bind_inputs(periods.trend, "trips"),
    "reversal_netting": _bind_inputs(restatements.net_of_reversals, "silver", "year"),
    "revenue_bridge": _bind_inputs(restatements.bridge_revenue, "silver", "year"),
    "cash_tip_estimate": _bind_inputs(restatements.estimate_cash_tips, "trips"),
    "zone_daily_revenue": _bind_inputs(breakdowns.revenue_by_zone, "trips", "zones"),
    "payment_tip_mart": _bind_inputs(breakdowns.revenue_by_payment, "trips"),
    "top_routes": _bind_inputs(traffic.rank_routes, "trips", "zones"),
    "hourly_speed_profile": _bind_inputs(traffic.profile_speeds, "trips", "zones"),
    "trips_in_progress": _trips_in_progress,
    "zone_flow_imbalance": _bind_inputs(traffic.balance_flows, "trips", "zones"),
    "approx_daily_quantiles": _bind_inputs(columns.estimate_daily_quantiles, "trips"),
    "approx_column_cardinality": _bind_inputs(columns.estimate_cardinalities, "files"),
    "approx_distinct_routes": _distinct_routes,
    "approx_heavy_routes": _bind_inputs(routes.notable_routes, "trips"),
    "fare_outlier_trimming": _bind_inputs(fares.trim_fares, "trips"),
    "fare_model": _bind_inputs(fares.fit_tariffs, "silver_of_year"),
    "daily_fare_index": _bind_inputs(fares.index_fares, "trips"),
    "route_detours": _bind_inputs(detours.find_detours, "trips"),
    "zone_flow_rank": _bind_inputs(flows.rank_zones, "trips"),
    "zone_travel_times": _bind_inputs(flows.travel_times, "trips", "zones"),
    "trip_duration_model": _duration_model,
    "cash_payment_model": _cash_model,
    "zone_demand_clusters": _bind_inputs(demand.cluster_zones, "trips"),
    "zone_demand_forecast": _forecast,
    "trip_anomaly_scores": _anomaly_scores,
    "clock_reset_repair": _bind_inputs(clocks.repair_clocks, "positioned"),
    "clock_repaired_revenue": _bind_inputs(
        clocks.restate_revenue, "positioned", "year"
    ),
}
