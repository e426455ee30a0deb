"""Datasets for the operations dashboard, usable with any charting tool.

All queries read the published mart (one row per day for a single year), never trip-level data.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterlake.functions.money import (
    exact_sum,
    unrounded_total,
    rounded_mean,
    rounded_total,
)
from meterlake.layers.gold import scratch_lake_with_mart

# Display labels for the payment share columns and the distance unit. The dashboard is in Spanish.
PAYMENT_LABELS = {
    "card_payment_share_pct": "Tarjeta",
    "cash_payment_share_pct": "Efectivo",
}
MILES = "millas"

_PICKUP_DATE_AS_TIMESTAMP = "CAST(pickup_date AS TIMESTAMP_NTZ) AS pickup_date"


def headline_figures(mart: DataFrame) -> DataFrame:
    """Compute the revenue, trip count, average fare and average distance KPIs with display strings.

    Averages are unweighted means of the daily averages. An empty mart returns no rows.
    """
    totals_df = mart.agg(
        F.count("*").alias("days"),
        F.sum("total_trips").alias("total_trips"),
        *exact_sum("total_revenue"),
        *exact_sum("avg_fare"),
        *exact_sum("avg_trip_distance"),
    ).filter("days > 0")
    revenue = rounded_total("total_revenue")
    formatted_fare = _format_number(rounded_mean("avg_fare", "days"))
    formatted_distance = _format_number(rounded_mean("avg_trip_distance", "days"))
    return totals_df.select(
        revenue.alias("total_revenue"),
        "total_trips",
        F.try_divide(unrounded_total("avg_fare"), "days").alias("avg_fare"),
        F.try_divide(unrounded_total("avg_trip_distance"), "days").alias(
            "avg_distance"
        ),
        F.concat(F.lit("$"), _format_number(revenue, thousands=",")).alias(
            "revenue_text"
        ),
        F.format_number("total_trips", 0).alias("trips_text"),
        F.concat(F.lit("$"), formatted_fare).alias("fare_text"),
        F.concat(formatted_distance, F.lit(f" {MILES}")).alias("distance_text"),
    )


def revenue_series(mart: DataFrame) -> DataFrame:
    """Return daily revenue in date order, with dates cast to timestamps for the time axis."""
    return mart.selectExpr(_PICKUP_DATE_AS_TIMESTAMP, "total_revenue").orderBy(
        "pickup_date"
    )


def payment_shares(mart: DataFrame) -> DataFrame:
    """Unpivot the card and cash percentages to one labelled row per day and payment method."""
    share_exprs = (f"{column} AS {label}" for column, label in PAYMENT_LABELS.items())
    wide_df = mart.selectExpr(_PICKUP_DATE_AS_TIMESTAMP, *share_exprs)
    return wide_df.unpivot("pickup_date", None, "Metodo_Pago", "Porcentaje")


def detail_table(mart: DataFrame) -> DataFrame:
    """Return the mart in descending date order, with a ``position`` row number.

    The unpartitioned window is safe because the mart has at most 366 rows at any trip volume.
    """
    position = F.row_number().over(Window.orderBy(F.desc("pickup_date")))
    return mart.select(position.alias("position"), "*").orderBy("position")


def dashboard_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the published mart and return the dashboard's four headline KPIs."""
    return headline_figures(_build_and_read_mart(spark, data_dir))


def dashboard_revenue_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the published mart and return the time series for the revenue chart."""
    return revenue_series(_build_and_read_mart(spark, data_dir))


def dashboard_payment_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the published mart and return the time series for the card and cash share chart."""
    return payment_shares(_build_and_read_mart(spark, data_dir))


def dashboard_detail_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the published mart and return the daily detail table, newest first."""
    return detail_table(_build_and_read_mart(spark, data_dir))


def _format_number(value: Column, thousands: str = "") -> Column:
    """Format an already rounded value with two decimal places, independent of locale."""
    return (
        F.when(F.isnan(value), "nan")
        .when(value == math.inf, "inf")
        .otherwise(F.replace(F.format_number(value, 2), F.lit(","), F.lit(thousands)))
    )


def _build_and_read_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    return scratch_lake_with_mart(spark, data_dir).published_mart.read()
