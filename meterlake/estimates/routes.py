"""Approximate distinct route counts and heavy-hitter routes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.functions.clock import explode_periods
from meterlake.functions.sketches import distinct_estimate, distinct_sketch, fingerprint
from meterlake.layers.silver import ROUTE_COLUMNS, read_reporting_trips
from meterlake.marts.traffic import monthly_routes
from meterlake.sources.lake import Lake
from meterlake.sources.storage import checkpoint_dataframe

ROUTE_SUMMARIES_TABLE = "daily_route_summaries"
GRAINS = ("day", "week", "month", "year")

# A heavy-hitter route accounts for at least 1 / HEAVY_HITTER_DIVISOR of the month's trips.
HEAVY_HITTER_DIVISOR = 500


def build_route_summaries(lake: Lake, trips: DataFrame) -> DataFrame:
    """Overwrite the table of daily trip counts and route sketches, and return it."""
    lake.mart(ROUTE_SUMMARIES_TABLE).overwrite(
        trips.withColumn("route", fingerprint(*ROUTE_COLUMNS))
        .groupBy("pickup_date")
        .agg(F.count("*").alias("trips"), distinct_sketch("route").alias("routes"))
    )
    return read_route_summaries(lake)


def read_route_summaries(lake: Lake) -> DataFrame:
    """Read the table written by :func:`build_route_summaries`."""
    return lake.mart(ROUTE_SUMMARIES_TABLE).read()


def estimate_routes(summaries_df: DataFrame) -> DataFrame:
    """Roll up trip counts and approximate distinct routes by day, week, month and year.

    Only the daily summaries are read. Unlike distinct counts, sketches are mergeable, so a route
    served on several days is counted once.
    """
    return (
        summaries_df.select("trips", "routes", explode_periods("pickup_date", GRAINS))
        .groupBy("grain", "period_start")
        .agg(
            F.sum("trips").alias("trips"),
            distinct_estimate("routes").alias("routes_estimate"),
        )
    )


def notable_routes(trips: DataFrame, one_in: int = HEAVY_HITTER_DIVISOR) -> DataFrame:
    """Return the routes that account for at least ``1 / one_in`` of their month's trips.

    Consumers may treat ``trips_estimate`` as approximate, but the count is exact: routes are few
    relative to trips, so counting per route shuffles no more data than a frequency sketch would.
    """
    routes_df = checkpoint_dataframe(monthly_routes(trips).drop("revenue"))
    monthly_totals_df = routes_df.groupBy("pickup_month").agg(
        F.sum("trips").alias("month_trips")
    )
    return (
        routes_df.join(monthly_totals_df, "pickup_month")
        .filter(f"trips * {one_in:d} >= month_trips")
        .withColumnRenamed("trips", "trips_estimate")
    )


def approx_distinct_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily route sketches and use them to estimate distinct routes per period."""
    summaries_df = build_route_summaries(
        Lake.scratch(spark), read_reporting_trips(spark, data_dir)
    )
    return estimate_routes(summaries_df)


def approx_heavy_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the heavy-hitter routes for each month of the reporting year."""
    return notable_routes(read_reporting_trips(spark, data_dir))
