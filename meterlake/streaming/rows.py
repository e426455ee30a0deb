"""Append-only streams: bronze, silver with its quarantine table, and deduplicated trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.layers.silver import ROUTE_COLUMNS, TIMESTAMP_COLUMNS
from meterlake.maintenance.duplicates import TRIP_DEDUP_KEY, get_earliest_trip_records
from meterlake.maintenance.layout import pickup_day
from meterlake.operators.skew import BROADCAST_ROW_LIMIT
from meterlake.quality.validity import get_invalid_trips
from meterlake.sources.deliveries import DEFAULT_YEAR
from meterlake.sources.lake import Lake
from meterlake.sources.tables import Table
from meterlake.streaming.arrivals import arriving_bronze, arriving_trips
from meterlake.streaming.sinks import run_streams_until_caught_up, evaluated_once


def feed_bronze(lake: Lake, bronze: DataFrame) -> DataFrame:
    """Append new rows from a bronze stream to the lake and return the stored table."""
    table = lake.streamed_rows("bronze")
    run_streams_until_caught_up(lake, {"bronze": table.append_stream(bronze)})
    return table.read()


def feed_silver(lake: Lake, trips: DataFrame) -> DataFrame:
    """Append new trips to silver, copy invalid ones to the quarantine table, and return silver.

    Each table has its own checkpoint, so both recover from a failure between their commits.
    """
    silver = lake.streamed_rows("silver")
    quarantine = lake.streamed_rows("quarantine")
    writers = {
        "silver": silver.append_stream(trips),
        "quarantine": quarantine.append_stream(get_invalid_trips(trips)),
    }
    run_streams_until_caught_up(lake, writers)
    return silver.read()


def feed_distinct_trips(
    lake: Lake, trips: DataFrame, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Append deduplicated trips, however late duplicates arrive, and return the stored table.

    Without a watermark, ``dropDuplicates`` would keep every trip in state indefinitely and shuffle
    all duplicates of a trip to one task. Instead, each batch is checked against the target table,
    and duplicates within a batch are combined before the shuffle.
    """
    table = lake.streamed_rows(
        "distinct_trips", partition_by=("pickup_day", "micro_batch")
    )
    writer = trips.writeStream.foreachBatch(
        lambda batch, batch_id: append_new_trips(table, batch, batch_id, year)
    )
    run_streams_until_caught_up(lake, {"distinct_trips": writer})
    return table.read()


def append_new_trips(table: Table, batch: DataFrame, batch_id: int, year: int) -> None:
    """Append the trips in micro-batch ``batch_id`` that no earlier batch has written.

    Duplicates share a pickup time, so only this batch's pickup day partitions are scanned.
    A replayed batch ignores its own earlier output and overwrites it.
    """

    def write_batch(new_trips: DataFrame) -> None:
        rebalanced = new_trips.hint("rebalance", "pickup_day")
        table.replace_partitions(
            rebalanced.withColumn("micro_batch", F.lit(str(batch_id)))
        )

    deduplicated = (
        get_earliest_trip_records(batch)
        .drop("copies")
        .withColumn("pickup_day", pickup_day(year))
    )
    if batch_id == 0:
        write_batch(deduplicated)
        return
    with evaluated_once(deduplicated) as incoming:
        counts_by_day = dict(incoming.groupBy("pickup_day").count().collect())
        existing = table.read(only=counts_by_day).filter(
            f"bigint(micro_batch) < {batch_id}"
        )
        if sum(counts_by_day.values()) <= BROADCAST_ROW_LIMIT:
            # A few late trips can span many days; prefilter with a broadcast semi join to cut the shuffle.
            trip_hash = F.xxhash64(*TIMESTAMP_COLUMNS)
            incoming_hashes = F.broadcast(incoming.select(trip_hash.alias("wanted")))
            existing = existing.join(
                incoming_hashes, trip_hash == F.col("wanted"), "left_semi"
            )
        join_condition = F.expr(
            " AND ".join(f"new.{name} <=> seen.{name}" for name in TRIP_DEDUP_KEY)
        )
        write_batch(
            incoming.alias("new").join(
                existing.alias("seen"), join_condition, "left_anti"
            )
        )


def stream_bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landing files into a scratch lake exactly once and return the bronze table."""
    return feed_bronze(Lake.scratch(spark), arriving_bronze(spark, data_dir))


def stream_silver_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landing files into silver and quarantine; return identifying and derived columns."""
    silver = feed_silver(Lake.scratch(spark), arriving_trips(spark, data_dir))
    derived_cols = ("pickup_date", "trip_duration_minutes", "is_valid_trip")
    return silver.select(
        "month", *TIMESTAMP_COLUMNS, *ROUTE_COLUMNS, "total_amount", *derived_cols
    )


def stream_deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landing files into a deduplicated table and return its deduplication key columns."""
    deduplicated = feed_distinct_trips(
        Lake.scratch(spark), arriving_trips(spark, data_dir)
    )
    return deduplicated.select(*TRIP_DEDUP_KEY)
