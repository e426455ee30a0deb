"""Traffic marts: top routes, median speeds, concurrent trips and net flow per zone."""

from __future__ import annotations

import calendar
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterlake.functions.clock import (
    epoch_seconds,
    from_epoch_seconds,
    month_label,
    trip_seconds,
)
from meterlake.functions.numbers import as_id
from meterlake.layers.silver import (
    ROUTE_COLUMNS,
    read_landing_trips,
    read_reporting_trips,
    filter_valid_trips,
)
from meterlake.operators.medians import compute_middle_values
from meterlake.sources.deliveries import get_reporting_period
from meterlake.sources.zones import read_zones, with_pickup_borough

TOP_ROUTES = 10
SAMPLE_INTERVAL_SECONDS = 5 * 60


def monthly_routes(trips: DataFrame) -> DataFrame:
    """Aggregate trip count and revenue by pickup month and origin-destination pair."""
    return (
        trips.groupBy(
            F.trunc("pickup_date", "month").alias("pickup_month"),
            *map(as_id, ROUTE_COLUMNS),
        )
        .agg(F.count("*").alias("trips"), F.sum("total_amount").alias("revenue"))
        .withColumn("pickup_month", month_label("pickup_month"))
    )


def rank_routes(trips: DataFrame, zones: DataFrame, top: int = TOP_ROUTES) -> DataFrame:
    """Return the ``top`` routes by trip count per pickup borough and month; lower IDs win ties."""
    rank_window = Window.partitionBy("pickup_month", "borough").orderBy(
        F.desc("trips"), *ROUTE_COLUMNS
    )
    return (
        with_pickup_borough(monthly_routes(trips), zones)
        .withColumn("position", F.row_number().over(rank_window))
        .filter(F.col("position") <= top)
        .select(
            "pickup_month", "borough", "position", *ROUTE_COLUMNS, "trips", "revenue"
        )
    )


def profile_speeds(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute trip count and exact median duration and speed per borough, weekday and hour.

    Medians are robust to outliers such as a meter left running for a day. Monday is weekday 1.
    Speed is only defined for trips with a positive duration and a positive, finite distance.
    """
    group_keys = ["borough", "weekday", "hour"]
    measurements = (
        with_pickup_borough(trips, zones)
        .withColumn("seconds", trip_seconds())
        .selectExpr(
            "borough",
            "weekday(pickup_date) + 1 AS weekday",
            "hour(pickup_datetime) AS hour",
            """posexplode(array(
                   seconds / 60,
                   IF(seconds > 0 AND trip_distance > 0, 3600 * trip_distance / seconds, NULL)
               )) AS (is_speed, value)""",
        )
    )
    return (
        compute_middle_values(measurements, [*group_keys, "is_speed"], "value")
        .withColumn("median", F.expr("(lower_middle + upper_middle) / 2"))
        .groupBy(*group_keys)
        .agg(
            F.expr("max(value_count) FILTER (WHERE is_speed = 0) AS trips"),
            F.expr("max(median) FILTER (WHERE is_speed = 0) AS median_minutes"),
            F.expr("max(median) FILTER (WHERE is_speed = 1) AS median_mph"),
        )
    )


def count_active_trips(
    trips: DataFrame,
    start: date,
    end: date,
    step_seconds: int = SAMPLE_INTERVAL_SECONDS,
) -> DataFrame:
    """Count active trips at each sample time from ``start`` (inclusive) to ``end`` (exclusive).

    A trip is active over [pickup, dropoff). A range join would match a trip with a reset clock to
    every sample, so this uses a sweep line: each trip emits +1 at its first sample and -1 after
    its last, and the active count is the running sum of these deltas. The window processes one
    row per sample, regardless of the number of trips.
    """
    start_epoch = calendar.timegm(start.timetuple())
    num_samples = len(
        range(start_epoch, calendar.timegm(end.timetuple()), step_seconds)
    )

    def ceil_to_sample_index(column: str) -> Column:
        preceding_epoch = epoch_seconds(f"({column} - INTERVAL 1 MICROSECOND)")
        return F.greatest(
            F.floor((preceding_epoch - start_epoch) / step_seconds) + 1, F.lit(0)
        )

    sample_bounds = F.array(
        ceil_to_sample_index("pickup_datetime"),
        ceil_to_sample_index("dropoff_datetime"),
    )
    deltas = (
        trips.select(F.posexplode(sample_bounds).alias("is_dropoff", "mark"))
        .filter(f"mark < {num_samples}")
        .selectExpr("mark", "1 - 2 * is_dropoff AS change")
    )
    return (
        deltas.union(trips.sparkSession.range(num_samples).selectExpr("id", "0"))
        .groupBy("mark")
        .agg(F.sum("change").alias("change"))
        .select(
            from_epoch_seconds(F.col("mark") * step_seconds + start_epoch).alias(
                "instant"
            ),
            F.expr("sum(change) OVER (ORDER BY mark) AS active_trips"),
        )
    )


def balance_flows(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute pickups, dropoffs and net inflow per zone and hour of day.

    Positive ``spare_cabs`` means dropoffs exceed pickups, so cabs must leave empty; negative means
    cabs must arrive empty. The column sums to zero over all rows.
    """
    unpivot_sql = """stack(2, pickup_location_id, hour(pickup_datetime), true,
                       dropoff_location_id, hour(dropoff_datetime), false)
              AS (location_id, hour, is_pickup)"""
    return (
        trips.selectExpr(unpivot_sql)
        .groupBy(as_id("location_id"), "hour")
        .agg(
            F.count_if("is_pickup").alias("pickups"),
            F.count_if(~F.col("is_pickup")).alias("dropoffs"),
        )
        .join(zones, "location_id", "left")
        .select("location_id", "borough", "zone_name", "hour", "pickups", "dropoffs")
        .withColumn("spare_cabs", F.col("dropoffs") - F.col("pickups"))
    )


def top_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each borough's ten busiest routes per month of the reporting year."""
    return rank_routes(
        read_reporting_trips(spark, data_dir), read_zones(spark, data_dir)
    )


def hourly_speed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip count, median duration and median speed per borough and hour of the week."""
    return profile_speeds(
        read_reporting_trips(spark, data_dir), read_zones(spark, data_dir)
    )


def trips_in_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active trips at five-minute intervals over the quarter, for fleet sizing."""
    return count_active_trips(
        filter_valid_trips(read_landing_trips(spark, data_dir)), *get_reporting_period()
    )


def zone_flow_imbalance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cab surplus or deficit per zone and hour of day, for repositioning empty cabs."""
    return balance_flows(
        read_reporting_trips(spark, data_dir), read_zones(spark, data_dir)
    )
