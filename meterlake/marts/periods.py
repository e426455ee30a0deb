"""Revenue rollups by calendar period and daily revenue trends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterlake.functions.clock import explode_periods
from meterlake.functions.money import unrounded_total
from meterlake.layers.gold import merge_totals, daily_totals
from meterlake.layers.silver import read_reporting_trips

GRAINS = ("week", "month", "quarter", "year")


def roll_up(trips: DataFrame) -> DataFrame:
    """Return trip-weighted KPIs per week, month, quarter and year.

    The dashboard averages daily averages, which weights low- and high-volume days equally. This
    rollup sums the daily totals before dividing, so every trip has equal weight.
    """
    daily_df = daily_totals(trips).select(
        "*", F.expr("1L AS active_days"), explode_periods("pickup_date", GRAINS)
    )
    return merge_totals(daily_df.drop("pickup_date"), ("grain", "period_start")).select(
        "grain",
        "period_start",
        "total_trips",
        "active_days",
        unrounded_total("total_amount").alias("total_revenue"),
        F.try_divide(unrounded_total("fare_amount"), "total_trips").alias("avg_fare"),
        F.try_divide(unrounded_total("tip_amount"), "known_tips").alias("avg_tip"),
        F.try_divide(unrounded_total("trip_distance"), "total_trips").alias(
            "avg_trip_distance"
        ),
        F.expr("100 * card_trips / total_trips AS card_payment_share_pct"),
    )


def trend(trips: DataFrame) -> DataFrame:
    """Return daily revenue with a 7-day moving average, running total and week-over-week ratio.

    Missing dates between a year's first and last trip are zero-filled. Windows are partitioned by
    year, so a window partition never exceeds 366 rows.
    """
    year_window = Window.partitionBy("year").orderBy("pickup_date")
    daily_df = trips.groupBy("pickup_date").agg(
        F.year("pickup_date").alias("year"),
        F.count("*").alias("total_trips"),
        F.sum("total_amount").alias("revenue"),
    )
    gap_filled_df = (
        daily_df.withColumn(
            "gap", F.datediff(F.lead("pickup_date").over(year_window), "pickup_date")
        )
        .selectExpr("*", "explode(sequence(0, nvl(gap, 1) - 1)) AS later")
        .selectExpr(
            "year",
            "date_add(pickup_date, later) AS pickup_date",
            "IF(later = 0, total_trips, 0) AS total_trips",
            "IF(later = 0, revenue, 0) AS revenue",
        )
    )
    rolling_window = year_window.rowsBetween(-6, 0)
    cumulative_window = year_window.rowsBetween(Window.unboundedPreceding, 0)
    return gap_filled_df.select(
        "pickup_date",
        "total_trips",
        "revenue",
        F.when(
            F.count("*").over(rolling_window) == 7,
            F.avg("revenue").over(rolling_window),
        ).alias("revenue_7d_mean"),
        F.sum("revenue").over(cumulative_window).alias("running_revenue"),
        F.try_divide("revenue", F.lag("revenue", 7).over(year_window)).alias(
            "week_ratio"
        ),
    )


def kpi_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reporting year's trip-weighted KPIs per week, month, quarter and year."""
    return roll_up(read_reporting_trips(spark, data_dir))


def revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reporting year's daily revenue trend, smoothing out weekly seasonality."""
    return trend(read_reporting_trips(spark, data_dir))
