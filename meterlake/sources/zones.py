"""The taxi zone lookup table, keyed by location ID."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.sources import storage

UNKNOWN_BOROUGH = "unknown"

# Enough for tens of thousands of zones; a city typically has a few hundred.
BROADCAST_BYTES_LIMIT = 1024 * 1024


def read_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``taxi_zones``: borough, zone name and service zone for each unique ``location_id``.

    A small enough lookup gets a broadcast hint, so joins never shuffle all trips of a busy zone to
    one task. A larger lookup falls back to Spark's shuffle join and its skew handling.
    """
    path = f"{data_dir}/taxi_zones.parquet"
    schema = "location_id BIGINT, borough STRING, zone_name STRING, service_zone STRING"
    zones = spark.read.schema(schema).parquet(path)
    return (
        F.broadcast(zones)
        if storage.size_bytes(spark, path) <= BROADCAST_BYTES_LIMIT
        else zones
    )


def with_pickup_borough(rows: DataFrame, zones: DataFrame) -> DataFrame:
    """Add the ``borough`` of ``pickup_location_id``: 'unknown' where the lookup has none."""
    boroughs = zones.selectExpr("location_id AS pickup_location_id", "borough")
    return rows.join(boroughs, "pickup_location_id", "left").withColumn(
        "borough", F.coalesce("borough", F.lit(UNKNOWN_BOROUGH))
    )
