"""Deduplicate trips that were ingested more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.layers.silver import (
    NATURAL_KEY,
    ROUTE_COLUMNS,
    TIMESTAMP_COLUMNS,
    read_landing_trips,
)
from meterlake.operators.bitmaps import BITMAP_WORDS, bitmap_might_contain
from meterlake.sources.lake import FILE_MONTH_COLUMNS, Lake
from meterlake.sources.schemas import quoted

# Columns that identify a trip. Including total_amount keeps reversals and corrections distinct.
TRIP_DEDUP_KEY = (*NATURAL_KEY, "total_amount")


def get_earliest_trip_records(silver: DataFrame) -> DataFrame:
    """Return each trip's full record from its earliest file, with the row count as ``copies``.

    Key comparison is null-safe and treats NaNs as equal. Using an aggregate instead of a window
    lets partial aggregation reduce each trip to one row per task before the shuffle. Selecting the
    minimum row, ordered by file month first, keeps the result deterministic across task retries.
    """
    key_columns = {name.lower() for name in (*TRIP_DEDUP_KEY, *FILE_MONTH_COLUMNS)}
    value_columns = (
        quoted(name) for name in silver.columns if name.lower() not in key_columns
    )
    return (
        silver.groupBy(
            *TIMESTAMP_COLUMNS,
            *(name for name in TRIP_DEDUP_KEY if name not in TIMESTAMP_COLUMNS),
        )
        .agg(
            F.expr(
                f"min(struct({', '.join([*FILE_MONTH_COLUMNS, *value_columns])})) AS kept"
            ),
            F.count("*").alias("copies"),
        )
        .selectExpr("*", "kept.*")
        .selectExpr(*map(quoted, silver.columns), "copies")
    )


def deduplicate_trips(silver: DataFrame, bitmap_words: int = BITMAP_WORDS) -> DataFrame:
    """Deduplicate like :func:`get_earliest_trip_records` without sorting or shuffling unique trips.

    Only key hashes are counted, and the duplicate hashes populate a bitmap filter. Trips not in the
    bitmap skip deduplication. The rest are compared exactly, so ``bitmap_words`` does not affect
    the result; one word per four duplicated trips is sufficient.
    """
    trip_hash = F.xxhash64(*TRIP_DEDUP_KEY)
    duplicate_hashes = (
        silver.groupBy(trip_hash.alias("trip"))
        .count()
        .filter("count > 1")
        .select("trip")
    )
    is_possible_duplicate = bitmap_might_contain(
        trip_hash, duplicate_hashes, bitmap_words
    )
    unique_trips = silver.filter(~is_possible_duplicate).selectExpr("*", "1L AS copies")
    return unique_trips.union(
        get_earliest_trip_records(silver.filter(is_possible_duplicate))
    )


def build_deduplicated(lake: Lake, silver: DataFrame) -> DataFrame:
    """Overwrite the lake's deduplicated silver table and return its contents."""
    table = lake.silver_table("deduplicated")
    table.overwrite(deduplicate_trips(silver))
    return table.read()


def silver_deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the deduplicated silver table and return each trip with its occurrence count."""
    deduplicated = build_deduplicated(
        Lake.scratch(spark), read_landing_trips(spark, data_dir)
    )
    return deduplicated.select(
        "VendorID",
        "month",
        *TIMESTAMP_COLUMNS,
        *ROUTE_COLUMNS,
        "total_amount",
        "copies",
    )
