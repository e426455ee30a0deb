"""Monitoring of late-arriving trips and daily volume anomalies."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterlake.functions.clock import (
    MAX_FILE_MONTH_OFFSET_DAYS,
    file_month_start,
    is_near_file_month,
)
from meterlake.layers.silver import (
    read_landing_trips,
    read_reporting_trips,
    filter_valid_trips,
)
from meterlake.sources.deliveries import get_reporting_period

# Each day's baseline uses the same weekday in this many weeks before and after it.
COMPARED_WEEKS = 3

# Alert when a day's count deviates by more than this fraction of the baseline and by more than this
# many Poisson standard deviations. The second threshold prevents false alerts for small fleets.
ALERT_SHARE = 0.3
ALERT_DEVIATIONS = 4


def profile_lateness(
    silver: DataFrame, believable_days: int = MAX_FILE_MONTH_OFFSET_DAYS
) -> DataFrame:
    """Aggregate each file month's late-arriving valid trips by days from pickup to month start.

    ``covered_pct`` is the percentage of the file's late trips covered by a grace period of
    ``days_late``, which helps decide when a month can be closed. Dates more than ``believable_days``
    from mid-month are treated as meter clock resets rather than late arrivals and are excluded.
    """
    file_month_window = Window.partitionBy("year", "month")
    cumulative_trips = F.sum("trips").over(file_month_window.orderBy("days_late"))
    return (
        filter_valid_trips(silver)
        .withColumn("days_late", F.datediff(file_month_start(), "pickup_date"))
        .filter(
            (F.col("days_late") > 0)
            & is_near_file_month("pickup_datetime", believable_days)
        )
        .groupBy("year", "month", "days_late")
        .agg(F.count("*").alias("trips"), F.sum("total_amount").alias("revenue"))
        .withColumn(
            "covered_pct",
            100 * cumulative_trips / F.sum("trips").over(file_month_window),
        )
    )


def monitor_daily_volumes(trips: DataFrame, start: date, end: date) -> DataFrame:
    """Compare daily trip counts with a same-weekday baseline from ``start`` to ``end`` (exclusive).

    Row-level rules cannot detect missing rows. A day with a missing vendor feed or a duplicate load
    gets an ``alert`` of 'low' or 'high'; days with no trips are checked too. The baseline is a
    median, so one anomalous day does not trigger alerts in neighbouring weeks.
    """
    date_spine = trips.sparkSession.range((end - start).days, numPartitions=1).select(
        F.date_add(F.lit(start), F.col("id").cast("int")), F.lit(0)
    )
    daily_counts = (
        trips.filter((F.col("pickup_date") >= start) & (F.col("pickup_date") < end))
        .select("pickup_date", F.lit(1).alias("trips"))
        .union(date_spine)
        .groupBy("pickup_date")
        .agg(F.sum("trips").alias("trips"))
    )
    week_offset = F.col("weeks")
    baseline = F.col("usual_trips")
    deviation = F.col("trips") - baseline
    threshold = F.greatest(ALERT_SHARE * baseline, ALERT_DEVIATIONS * F.sqrt(baseline))
    return (
        daily_counts.withColumn(
            "weeks", F.explode(F.lit([*range(-COMPARED_WEEKS, COMPARED_WEEKS + 1)]))
        )
        .groupBy(F.date_add("pickup_date", 7 * week_offset).alias("pickup_date"))
        .agg(
            F.max(F.when(week_offset == 0, F.col("trips"))).alias("trips"),
            F.median(F.when(week_offset != 0, F.col("trips"))).alias("usual_trips"),
        )
        .filter(F.isnotnull("trips"))
        .withColumn(
            "alert",
            F.when(deviation > threshold, "high").when(-deviation > threshold, "low"),
        )
    )


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the late-arriving trips in each monthly file to help choose a grace period."""
    return profile_lateness(read_landing_trips(spark, data_dir))


def daily_volume_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days in the quarter with unusually low or high trip counts to help detect data loss."""
    return monitor_daily_volumes(
        read_reporting_trips(spark, data_dir), *get_reporting_period()
    )
