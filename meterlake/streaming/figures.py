"""Streaming aggregations that are updated as trips arrive.

None of them uses a watermark: trips arrive weeks late, and a single bad meter timestamp in 2031
would advance the watermark past all valid data. State stays manageable without one, because it
grows with the number of time buckets and zones rather than the number of trips.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.functions.clock import file_month_start, start_of_hour
from meterlake.functions.numbers import as_id
from meterlake.layers.gold import DAILY_KEYS, daily_revenue
from meterlake.layers.silver import filter_valid_trips
from meterlake.sources.deliveries import DEFAULT_YEAR
from meterlake.sources.lake import Lake
from meterlake.sources.schemas import union_all
from meterlake.sources.tables import Table
from meterlake.streaming.arrivals import arriving_trips
from meterlake.streaming.sinks import (
    run_streams_until_caught_up,
    evaluated_once,
    build_upsert_writer,
)

# Alert when an hour has at least this many invalid rows and they exceed this percentage of its rows.
ALERT_MIN_INVALID_ROWS = 3
ALERT_PERCENT = 10

QUARTER_MINUTES = 15
QUARTERS_PER_WINDOW = 4
_WINDOW_KEYS = ("window_start", "pickup_location_id")
_WINDOW_METRICS = ("trips", "revenue")

# Number of days a pickup may precede its file's month without counting as late.
ALLOWED_LATENESS_DAYS = 3

# State partition counts, sized for a year of daily or hourly keys and of quarter hours per zone.
CALENDAR_PARTITIONS = 4
ZONE_WINDOW_PARTITIONS = 64


def feed_daily_revenue(
    lake: Lake, trips: DataFrame, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Update the streaming daily mart for ``year``; late-arriving trips revise earlier days."""
    return _run_upsert_stream(
        lake,
        "daily_revenue",
        daily_revenue(filter_valid_trips(trips, year)),
        DAILY_KEYS,
    )


def feed_hourly_quality(lake: Lake, trips: DataFrame) -> DataFrame:
    """Update the invalid rate per pickup hour, setting ``alert`` where the thresholds are breached."""
    hourly_counts = trips.groupBy(
        start_of_hour("pickup_datetime").alias("pickup_hour")
    ).agg(
        F.count("*").alias("total_rows"),
        F.count_if(~F.col("is_valid_trip")).alias("invalid_rows"),
    )
    hourly_quality = hourly_counts.selectExpr(
        "*",
        "100 * invalid_rows / total_rows AS invalid_rate",
        f"""invalid_rows >= {ALERT_MIN_INVALID_ROWS}
            AND 100 * invalid_rows > {ALERT_PERCENT} * total_rows AS alert""",
    )
    return _run_upsert_stream(lake, "hourly_quality", hourly_quality, ["pickup_hour"])


def feed_zone_demand(
    lake: Lake, trips: DataFrame, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Update pickups and revenue per zone and sliding one-hour window.

    Trips are pre-aggregated by quarter hour, so only those totals are exploded into windows.
    """
    table = lake.streamed_rows("zone_demand", partition_by=("day",))
    quarter_hour_totals = (
        filter_valid_trips(trips, year)
        .select(
            F.window("pickup_datetime", f"{QUARTER_MINUTES} minutes")["start"].alias(
                "quarter"
            ),
            as_id("pickup_location_id"),
            "total_amount",
        )
        .groupBy("quarter", "pickup_location_id")
        .agg(F.count("*").alias("trips"), F.sum("total_amount").alias("revenue"))
    )
    writer = quarter_hour_totals.writeStream.outputMode("update").foreachBatch(
        lambda updates, _: upsert_windows(table, updates)
    )
    run_streams_until_caught_up(lake, {"zone_demand": writer}, ZONE_WINDOW_PARTITIONS)
    return table.read().select(*_WINDOW_KEYS, *_WINDOW_METRICS)


def upsert_windows(table: Table, quarter_hour_totals: DataFrame) -> None:
    """Upsert ``quarter_hour_totals`` into their windows, rewriting only the affected day partitions.

    Each window stores its quarter-hour totals separately, so replaying a batch is idempotent.
    """
    slots = range(QUARTERS_PER_WINDOW)
    latest_slot_exprs = [
        F.expr(
            f"coalesce(max(IF(slot = {slot}, {metric}, NULL)), max({metric}_{slot}), 0)"
        ).alias(f"{metric}_{slot}")
        for metric in _WINDOW_METRICS
        for slot in slots
    ]
    total_cols = {
        metric: sum(F.col(f"{metric}_{slot}") for slot in slots)
        for metric in _WINDOW_METRICS
    }
    null_slot_cols = {
        f"{metric}_{slot}": F.lit(None) for metric in _WINDOW_METRICS for slot in slots
    }
    window_start = F.expr(f"quarter - slot * INTERVAL {QUARTER_MINUTES} MINUTE")
    with evaluated_once(quarter_hour_totals) as updates:
        window_rows = (
            updates.withColumn("slot", F.explode(F.lit(list(slots))))
            .withColumn("window_start", window_start)
            .withColumn("day", F.to_date("window_start").cast("string"))
            .withColumns(null_slot_cols)
        )
        if table.exists():
            table.recover()
            affected_days = {
                day for (day,) in window_rows.select("day").distinct().collect()
            }
            window_rows = union_all([window_rows, table.read(only=affected_days)])
        windows = (
            window_rows.groupBy("day", *_WINDOW_KEYS)
            .agg(*latest_slot_exprs)
            .withColumns(total_cols)
        )
        table.replace_partitions(windows.repartition("day"))


def feed_closed_books(
    lake: Lake, trips: DataFrame, grace_days: int = ALLOWED_LATENESS_DAYS
) -> DataFrame:
    """Update the daily totals of on-time and late trips, and append late trips to their own table.

    A trip is late if it was picked up more than ``grace_days`` before the start of its file's month.
    The cutoff depends on the file rather than the maximum event time, so neither arrival order nor
    future-dated timestamps affect which trips are late.
    """
    is_late = F.datediff(file_month_start(), "pickup_date") > grace_days
    flagged_trips = filter_valid_trips(trips).withColumn("is_late", is_late)
    daily_totals = flagged_trips.groupBy(*DAILY_KEYS).agg(
        F.count_if(~F.col("is_late")).alias("on_time_trips"),
        F.count_if("is_late").alias("late_trips"),
        F.expr("sum(IF(is_late, 0, total_amount)) AS on_time_revenue"),
        F.expr("sum(IF(is_late, total_amount, 0)) AS late_revenue"),
    )
    totals_table = lake.streamed_figures("closed_books")
    late_trips_table = lake.streamed_rows("late_trips")
    writers = {
        "closed_books": build_upsert_writer(totals_table, daily_totals, DAILY_KEYS),
        "late_trips": late_trips_table.append_stream(
            flagged_trips.filter("is_late").drop("is_late")
        ),
    }
    run_streams_until_caught_up(lake, writers, CALENDAR_PARTITIONS)
    return totals_table.read()


def stream_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landing files into a daily mart whose final state matches the published mart."""
    return feed_daily_revenue(Lake.scratch(spark), arriving_trips(spark, data_dir))


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landing files into hourly invalid rates to detect data quality issues on arrival."""
    return feed_hourly_quality(Lake.scratch(spark), arriving_trips(spark, data_dir))


def stream_zone_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landing files into demand per zone, in one-hour windows sliding every 15 minutes."""
    return feed_zone_demand(Lake.scratch(spark), arriving_trips(spark, data_dir))


def stream_late_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landing files into daily totals that report late trips separately."""
    return feed_closed_books(Lake.scratch(spark), arriving_trips(spark, data_dir))


def _run_upsert_stream(
    lake: Lake, name: str, aggregates: DataFrame, keys: Sequence[str]
) -> DataFrame:
    table = lake.streamed_figures(name)
    run_streams_until_caught_up(
        lake, {name: build_upsert_writer(table, aggregates, keys)}, CALENDAR_PARTITIONS
    )
    return table.read()
