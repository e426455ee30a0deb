"""Silver layer: trips with standardized column names, pickup date, duration and a validity flag.

Invalid trips are flagged and kept, so they can be audited and row counts reconcile across layers.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from meterlake.functions.clock import picked_up_in, trip_minutes
from meterlake.functions.money import rounded_percent
from meterlake.functions.validity import is_valid_trip
from meterlake.layers.bronze import load_bronze, to_bronze
from meterlake.sources.deliveries import (
    DEFAULT_SERVICE,
    DEFAULT_YEAR,
    LandingFile,
    require_landing_files,
)
from meterlake.sources.lake import Lake
from meterlake.sources.schemas import SchemaError, quoted

log = logging.getLogger(__name__)

# Maps lowercase source column names to silver names. Each service has its own timestamp prefix.
STANDARD_NAMES = {
    "tpep_pickup_datetime": "pickup_datetime",
    "tpep_dropoff_datetime": "dropoff_datetime",
    "lpep_pickup_datetime": "pickup_datetime",
    "lpep_dropoff_datetime": "dropoff_datetime",
    "pulocationid": "pickup_location_id",
    "dolocationid": "dropoff_location_id",
}

TIMESTAMP_COLUMNS = ("pickup_datetime", "dropoff_datetime")
ROUTE_COLUMNS = ("pickup_location_id", "dropoff_location_id")

# Trips have no unique id; these columns are the closest approximation.
NATURAL_KEY = ("VendorID", *TIMESTAMP_COLUMNS, *ROUTE_COLUMNS)

# Columns required by the validity rules and the daily mart.
REQUIRED_COLUMNS = (
    *TIMESTAMP_COLUMNS,
    *ROUTE_COLUMNS,
    "passenger_count",
    "trip_distance",
    "fare_amount",
    "total_amount",
    "tip_amount",
    "payment_type",
)


def to_silver(bronze: DataFrame) -> DataFrame:
    """Transform one service's bronze rows to silver, one-to-one. Supports batch and streaming."""
    return with_derived_columns(with_standard_names(bronze))


def with_standard_names(bronze: DataFrame) -> DataFrame:
    """Standardize the timestamp and location id columns; raise if a required column is missing."""
    column_mapping = {
        STANDARD_NAMES.get(name.lower(), name): name for name in bronze.columns
    }
    if len(column_mapping) < len(bronze.columns):
        raise SchemaError(
            "Bronze mixes the time columns of two services; convert each by itself"
        )
    missing = [
        name for name in REQUIRED_COLUMNS if name not in map(str.lower, column_mapping)
    ]
    if missing:
        raise SchemaError(f"Trips lack required columns: {', '.join(missing)}")
    return bronze.selectExpr(
        *(
            (
                f"CAST({quoted(source_name)} AS TIMESTAMP_NTZ) AS {target_name}"
                if target_name in TIMESTAMP_COLUMNS
                else f"{quoted(source_name)} AS {quoted(target_name)}"
            )
            for target_name, source_name in column_mapping.items()
        )
    )


def with_derived_columns(trips: DataFrame) -> DataFrame:
    """Add or recompute the pickup date, trip duration and validity flag."""
    return trips.withColumns(
        {
            "pickup_date": F.expr("CAST(pickup_datetime AS DATE)"),
            "trip_duration_minutes": trip_minutes(),
            "is_valid_trip": is_valid_trip(),
        }
    )


def filter_valid_trips(silver: DataFrame, year: int | None = None) -> DataFrame:
    """Return the valid trips, optionally only those picked up in ``year``.

    The filter uses the pickup date rather than the file's year, because meters with reset clocks
    produce trips dated 2001 in the current year's files.
    """
    valid = silver.filter("is_valid_trip")
    return valid if year is None else valid.filter(picked_up_in(year))


def quality_metrics() -> list[Column]:
    """Return aggregates for total, valid and invalid counts and invalid percentage (0 if empty)."""
    invalid_rate = rounded_percent("count_if(NOT is_valid_trip)", "count(*)")
    return [
        F.count("*").alias("total_rows"),
        F.count_if("is_valid_trip").alias("valid_rows"),
        F.count_if(~F.col("is_valid_trip")).alias("invalid_rows"),
        F.coalesce(invalid_rate, F.lit(0.0)).alias("invalid_rate"),
    ]


def build_silver(lake: Lake) -> dict[str, float]:
    """Rebuild silver from the bronze table and return the quality metrics observed on write."""
    observation = Observation()
    lake.silver.overwrite(
        to_silver(lake.bronze.read()).observe(observation, *quality_metrics())
    )
    metrics = observation.get
    log.info(
        "Silver holds %(total_rows)d rows: %(valid_rows)d valid, "
        "%(invalid_rows)d invalid (%(invalid_rate).2f%%)",
        metrics,
    )
    return metrics


def read_delivery_trips(
    spark: SparkSession, deliveries: Sequence[LandingFile]
) -> DataFrame:
    """Read one service's deliveries directly as silver rows, without writing any tables."""
    return to_silver(to_bronze(spark, deliveries))


def read_landing_trips(
    spark: SparkSession,
    landing_dir: str,
    service: str = DEFAULT_SERVICE,
    year: int = DEFAULT_YEAR,
) -> DataFrame:
    """Read a landing folder directly as silver rows.

    Bronze and silver are both projections, so column pruning reaches the landing file scan.
    """
    return read_delivery_trips(
        spark, require_landing_files(spark, landing_dir, service, year)
    )


def read_reporting_trips(
    spark: SparkSession, landing_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Read the landing trips used in business metrics: valid trips picked up in ``year``."""
    return filter_valid_trips(read_landing_trips(spark, landing_dir, year=year), year)


def silver_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build bronze and silver from the monthly files in a scratch lake and return silver."""
    lake = Lake.scratch(spark)
    load_bronze(lake, require_landing_files(spark, data_dir))
    build_silver(lake)
    return lake.silver.read()
