"""Reports on invalid trips: counts, failed rules, rates by vendor and impact on metrics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.functions.clock import picked_up_in, trip_seconds
from meterlake.functions.numbers import as_id
from meterlake.functions.validity import RULES, failed_rules, failure_bitmask
from meterlake.layers.silver import (
    ROUTE_COLUMNS,
    TIMESTAMP_COLUMNS,
    read_delivery_trips,
    read_landing_trips,
    quality_metrics,
)
from meterlake.operators.skew import repartition_for_write
from meterlake.sources.deliveries import DEFAULT_YEAR, require_landing_files
from meterlake.sources.lake import Lake
from meterlake.sources.schemas import create_single_row_df

# Flag a vendor-day with at least this many invalid rows and over this multiple of the fleet's rate.
FLAG_MIN_INVALID_ROWS = 5
FLAG_RATE_MULTIPLE = 2


def summarize_quality(silver: DataFrame) -> DataFrame:
    """Return one row with the total, valid and invalid row counts and the invalid percentage."""
    return silver.agg(*quality_metrics())


def count_rule_failures(silver: DataFrame, months: Sequence[str] = ()) -> DataFrame:
    """Count the rows that fail each rule, and those that fail only that rule, per file month.

    Trips are pre-aggregated by failure bitmask, so only a few rows need to be exploded by rule.
    Every month in ``months`` is reported, with zero counts if it has no rows.
    """
    bitmask_counts = silver.groupBy("month", failure_bitmask().alias("failed")).count()
    zero_counts = create_single_row_df(silver.sparkSession).select(
        F.explode(F.lit(list(months)).cast("array<string>")), F.lit(0), F.lit(0)
    )
    return (
        bitmask_counts.union(zero_counts)
        .select("*", F.posexplode(F.lit(list(RULES))).alias("bit", "rule"))
        .groupBy("month", "rule")
        .agg(
            F.expr("sum(count * bit_get(failed, bit)) AS failed_rows"),
            F.expr(
                "sum(IF(failed = shiftleft(1, bit), count, 0)) AS only_failure_rows"
            ),
        )
    )


def get_invalid_trips(silver: DataFrame) -> DataFrame:
    """Return invalid trips with a ``failed_rules`` column added. Supports streaming DataFrames."""
    return silver.filter("NOT is_valid_trip").withColumn("failed_rules", failed_rules())


def build_quarantine(lake: Lake, silver: DataFrame) -> DataFrame:
    """Overwrite the lake's quarantine table with the invalid trips and return it."""
    table = lake.silver_table("quarantine")
    table.overwrite(
        repartition_for_write(get_invalid_trips(silver), table.partition_by)
    )
    return table.read()


def measure_anomaly_impact(silver: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Compute the daily mean fare and fleet speed in ``year`` for all trips and for valid trips."""

    def compute_avg_mph(condition: str) -> Column:
        filter_sql = (
            f"{condition} AND trip_distance IS NOT NULL AND seconds IS NOT NULL"
        )
        total_seconds = f"sum(seconds) FILTER (WHERE {filter_sql})"
        total_miles = f"sum(trip_distance) FILTER (WHERE {filter_sql})"
        return F.expr(
            f"IF({total_seconds} > 0, 3600 * {total_miles} / {total_seconds}, NULL)"
        )

    return (
        silver.filter(picked_up_in(year))
        .withColumn("seconds", trip_seconds())
        .groupBy("pickup_date")
        .agg(
            F.count("*").alias("all_trips"),
            F.count_if("is_valid_trip").alias("valid_trips"),
            F.avg("fare_amount").alias("all_avg_fare"),
            F.expr("avg(fare_amount) FILTER (WHERE is_valid_trip) AS valid_avg_fare"),
            compute_avg_mph("true").alias("all_mph"),
            compute_avg_mph("is_valid_trip").alias("valid_mph"),
        )
    )


def rate_vendors(silver: DataFrame) -> DataFrame:
    """Compare each vendor's daily invalid percentage with the fleet's and flag high outliers."""
    # Compare the rates by cross-multiplying as decimals, which is exact and avoids bigint overflow.
    exceeds_rate_threshold = f"""CAST(invalid_rows AS DECIMAL(18)) * fleet_rows
                    > CAST({FLAG_RATE_MULTIPLE} * fleet_invalid AS DECIMAL(18)) * total_rows"""
    return (
        silver.groupBy(as_id("VendorID", "vendor_id"), "pickup_date")
        .agg(
            F.count("*").alias("total_rows"),
            F.count_if(~F.col("is_valid_trip")).alias("invalid_rows"),
        )
        .selectExpr(
            "*",
            "sum(total_rows) OVER (PARTITION BY pickup_date) AS fleet_rows",
            "sum(invalid_rows) OVER (PARTITION BY pickup_date) AS fleet_invalid",
        )
        .selectExpr(
            "* EXCEPT (fleet_rows, fleet_invalid)",
            "100 * invalid_rows / total_rows AS invalid_rate",
            "100 * fleet_invalid / fleet_rows AS fleet_invalid_rate",
            f"invalid_rows >= {FLAG_MIN_INVALID_ROWS} AND {exceeds_rate_threshold} AS flagged",
        )
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the invalid rate of landed trips, the key metric to monitor across loads."""
    return summarize_quality(read_landing_trips(spark, data_dir))


def invalid_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report validity rule failures per monthly file to explain a rise in the invalid rate."""
    landing_files = require_landing_files(spark, data_dir)
    months = [landing_file.month for landing_file in landing_files]
    return count_rule_failures(read_delivery_trips(spark, landing_files), months)


def invalid_trip_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid trips for auditing and return the columns that the rules check."""
    quarantine = build_quarantine(
        Lake.scratch(spark), read_landing_trips(spark, data_dir)
    )
    measure_columns = (
        "passenger_count",
        "trip_distance",
        "fare_amount",
        "total_amount",
    )
    return quarantine.select(
        "month", *TIMESTAMP_COLUMNS, *ROUTE_COLUMNS, *measure_columns, "failed_rules"
    )


def anomaly_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily mean fare and speed with and without the validity filter to show its impact."""
    return measure_anomaly_impact(read_landing_trips(spark, data_dir))


def vendor_daily_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report invalid rates by meter vendor and day to identify the source of bad data."""
    return rate_vendors(read_landing_trips(spark, data_dir))
