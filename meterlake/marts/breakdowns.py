"""Materialized marts that break down daily revenue by pickup zone, payment method and service."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.functions.numbers import as_id
from meterlake.layers.gold import (
    PAYMENT_TYPE_CARD,
    PAYMENT_TYPE_CASH,
    DAILY_KEYS,
    daily_revenue,
)
from meterlake.layers.silver import (
    read_landing_trips,
    read_reporting_trips,
    filter_valid_trips,
)
from meterlake.sources.deliveries import DEFAULT_YEAR
from meterlake.sources.lake import FILE_MONTH_COLUMNS, Lake
from meterlake.sources.schemas import SchemaError, align_schemas, union_all
from meterlake.sources.zones import read_zones

SERVICES = ("yellow", "green")


def revenue_by_zone(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return trip count, revenue, average fare and daily revenue share per day and pickup zone.

    The zone lookup is joined after aggregation, so busy zones do not skew the join. IDs missing
    from the lookup are kept with null names.
    """
    zone_lookup = zones.selectExpr(
        "location_id AS pickup_location_id", "borough", "zone_name"
    )
    daily_revenue_sql = "sum(total_revenue) OVER (PARTITION BY pickup_date)"
    return (
        trips.groupBy("pickup_date", as_id("pickup_location_id"))
        .agg(
            F.count("*").alias("total_trips"),
            F.sum("total_amount").alias("total_revenue"),
            F.avg("fare_amount").alias("avg_fare"),
        )
        .join(zone_lookup, "pickup_location_id", "left")
        .selectExpr(
            "pickup_date",
            *zone_lookup.columns,
            "total_trips",
            "total_revenue",
            "avg_fare",
            f"try_divide(100 * total_revenue, {daily_revenue_sql}) AS revenue_share_pct",
        )
    )


def revenue_by_payment(trips: DataFrame) -> DataFrame:
    """Return daily trip, revenue and tip metrics per payment method ('card', 'cash' or 'other').

    ``tip_pct`` is tips as a percentage of fares, counting only trips with a non-null tip.
    """
    method_sql = f"CASE payment_type WHEN {PAYMENT_TYPE_CARD} THEN 'card' WHEN {PAYMENT_TYPE_CASH} THEN 'cash' ELSE 'other' END"
    fare_total_sql = "sum(fare_amount) FILTER (WHERE tip_amount IS NOT NULL)"
    return trips.groupBy("pickup_date", F.expr(method_sql).alias("method")).agg(
        F.count("*").alias("trips"),
        F.expr(
            "count_if(tip_amount > 0 AND tip_amount < double('inf')) AS tipped_trips"
        ),
        F.sum("total_amount").alias("revenue"),
        F.expr(f"try_divide(100 * sum(tip_amount), {fare_total_sql}) AS tip_pct"),
    )


def build_zone_mart(lake: Lake, trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Overwrite the zone mart with :func:`revenue_by_zone` and return it."""
    mart = lake.mart("zone_daily_revenue")
    mart.overwrite(revenue_by_zone(trips, zones))
    return mart.read()


def build_payment_mart(lake: Lake, trips: DataFrame) -> DataFrame:
    """Overwrite the payment mart with :func:`revenue_by_payment` and return it."""
    mart = lake.mart("payment_daily_revenue")
    mart.overwrite(revenue_by_payment(trips))
    return mart.read()


def build_service_mart(
    lake: Lake,
    landing_dir: str,
    services: Sequence[str] = SERVICES,
    year: int = DEFAULT_YEAR,
) -> DataFrame:
    """Write a combined silver table for ``services``, then build and return the daily service mart.

    Each service is standardized and validated separately, so the union cannot mask missing
    columns. Service-specific columns are null for the other services.
    """
    service_dfs = []
    for service in services:
        try:
            service_dfs.append(
                read_landing_trips(lake.spark, landing_dir, service, year)
            )
        except SchemaError as error:
            raise SchemaError(f"Service {service}: {error}") from error
    silver = lake.silver_table(
        "all_services", partition_by=("service_type", *FILE_MONTH_COLUMNS)
    )
    silver.overwrite(union_all(align_schemas(service_dfs)))
    mart = lake.mart("service_daily_revenue")
    mart.overwrite(
        daily_revenue(
            filter_valid_trips(silver.read(), year), ("service_type", *DAILY_KEYS)
        )
    )
    return mart.read()


def zone_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the mart of daily revenue by pickup zone."""
    trips = read_reporting_trips(spark, data_dir)
    zones = read_zones(spark, data_dir)
    return build_zone_mart(Lake.scratch(spark), trips, zones)


def payment_tip_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the mart of daily revenue and tips by payment method."""
    return build_payment_mart(
        Lake.scratch(spark), read_reporting_trips(spark, data_dir)
    )


def multi_service_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write yellow and green trips to one silver table and return daily revenue by service."""
    return build_service_mart(Lake.scratch(spark), data_dir)
