"""Broadcast and salting helpers for handling data skew in joins and writes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# For rows with a few numeric columns, this is tens of megabytes per executor.
BROADCAST_ROW_LIMIT = 500_000

# Number of salt buckets per join key.
SALTS = 1024

# Number of salt buckets per output partition, before Spark splits them further by size.
WRITE_SALTS = 8


def broadcast_if_small(rows: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint if ``row_count`` is within the limit, which assumes narrow rows."""
    return F.broadcast(rows) if row_count <= BROADCAST_ROW_LIMIT else rows


def salt(row_key: str) -> Column:
    """Return an evenly distributed ``salt`` column that is deterministic across task retries."""
    return F.expr(f"pmod(hash({row_key}), {SALTS}) AS salt")


def collect_salts() -> Column:
    """Collect a group's distinct :func:`salt` values (at most ``SALTS``) into ``salts``."""
    return F.collect_set("salt").alias("salts")


def salted_join(rows: DataFrame, summaries: DataFrame, key: str) -> DataFrame:
    """Inner join salted ``rows`` with per-key ``summaries`` aggregated with :func:`collect_salts`.

    Each summary is replicated only to the salts present for its key, so a hot key is spread over
    many tasks while other keys get no more copies than they have rows.
    """
    replicated = summaries.withColumn("salt", F.explode("salts")).drop("salts")
    return rows.join(replicated, [key, "salt"]).drop("salt")


def repartition_for_write(rows: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rebalance ``rows`` by the partition columns and a salt to avoid writing many small files.

    Adaptive query execution coalesces a small partition's salt buckets and splits a large one's.
    """
    salted = rows.withColumn("_salt", F.spark_partition_id() % WRITE_SALTS)
    return salted.hint("rebalance", *partition_by, "_salt").drop("_salt")
