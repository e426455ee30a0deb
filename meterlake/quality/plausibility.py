"""Checks beyond the validity rules: implausible or out-of-month trips, bad totals and duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.functions.clock import month_label, trip_seconds
from meterlake.functions.money import whole_cents
from meterlake.functions.numbers import as_id, finite_or_null
from meterlake.layers.silver import (
    NATURAL_KEY,
    ROUTE_COLUMNS,
    TIMESTAMP_COLUMNS,
    read_landing_trips,
    filter_valid_trips,
)
from meterlake.sources.deliveries import DEFAULT_YEAR

# Flag zero-distance fares of 100 or more, speeds over 100 mph and durations over 12 hours.
IMPLAUSIBILITY_RULES = {
    "zero_miles_high_fare": "trip_distance = 0 AND fare_amount >= 100",
    "too_fast": "36 * trip_distance > seconds",
    "too_long": "seconds > 12 * 3600",
}

# Charge columns that should add up to total_amount.
CHARGES = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
    "airport_fee",
    "cbd_fee",
)


def flag_implausible(silver: DataFrame) -> DataFrame:
    """Return valid trips that are physically implausible, with one flag column per rule."""
    return (
        filter_valid_trips(silver)
        .select(
            "month", *TIMESTAMP_COLUMNS, *ROUTE_COLUMNS, "trip_distance", "fare_amount"
        )
        .withColumn("seconds", trip_seconds())
        .selectExpr(
            "*",
            *(
                f"{condition} AS {flag}"
                for flag, condition in IMPLAUSIBILITY_RULES.items()
            ),
        )
        .filter(" OR ".join(IMPLAUSIBILITY_RULES))
    )


def measure_contamination(silver: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Break down the rows of each file month in ``year`` by pickup month.

    ``placement`` indicates whether the pickup month is 'before', 'inside' or 'after' the file month.
    """
    return (
        silver.filter(f"year = '{year:04d}'")
        .groupBy("month", F.trunc("pickup_date", "month").alias("first_day"))
        .agg(
            F.count("*").alias("row_count"),
            F.count_if("is_valid_trip").alias("valid_rows"),
            F.expr("sum(IF(is_valid_trip, total_amount, 0)) AS valid_revenue"),
        )
        .withColumn("pickup_month", month_label("first_day"))
        .selectExpr(
            "month",
            "coalesce(pickup_month, 'unknown') AS pickup_month",
            f"""CASE WHEN pickup_month IS NULL THEN 'unknown'
                     WHEN pickup_month < concat('{year:04d}-', month) THEN 'before'
                     WHEN pickup_month > concat('{year:04d}-', month) THEN 'after'
                     ELSE 'inside' END AS placement""",
            "row_count",
            "valid_rows",
            "valid_revenue",
            f"year(first_day) <=> {year:d} AS in_reporting_year",
        )
    )


def check_totals(silver: DataFrame) -> DataFrame:
    """Count totals that are above or below the sum of their charges, per file month and vendor.

    Amounts are compared in whole cents, and null or missing charges are treated as zero. A row with
    a null total, or a NaN or infinite amount, has no finite gap and is counted but not checked.
    """
    available_columns = {name.lower() for name in silver.columns}
    gap_cents = whole_cents("total_amount")
    for charge in CHARGES:
        if charge in available_columns:
            gap_cents -= F.zeroifnull(whole_cents(charge))
    return (
        silver.withColumn("gap", gap_cents)
        .select(
            "month", as_id("VendorID", "vendor_id"), finite_or_null("gap").alias("gap")
        )
        .groupBy("month", "vendor_id")
        .agg(
            F.count("*").alias("row_count"),
            F.count("gap").alias("checked_rows"),
            F.count_if(F.col("gap") > 0).alias("over_rows"),
            F.count_if(F.col("gap") < 0).alias("under_rows"),
            F.expr("coalesce(sum(bigint(gap)), 0) AS net_gap_cents"),
        )
    )


def find_repeated_keys(silver: DataFrame) -> DataFrame:
    """Return duplicate natural keys, ignoring rows with a null key column.

    One distinct total indicates plain duplicates; several indicate reversals or corrections. Each
    key's file months (within a single year) are tracked in a bitmask, because running distinct
    counts on both months and totals would triple the number of shuffled rows.
    """
    return (
        silver.filter(" AND ".join(f"{column} IS NOT NULL" for column in NATURAL_KEY))
        .groupBy(*NATURAL_KEY, "total_amount")
        .agg(
            F.count("*").alias("rows"),
            F.expr(
                "bit_or(shiftleft(1L, coalesce(try_cast(month AS INT), 0))) AS months"
            ),
        )
        .groupBy(
            as_id("VendorID", "vendor_id"),
            *TIMESTAMP_COLUMNS,
            *map(as_id, ROUTE_COLUMNS),
        )
        .agg(
            F.sum("rows").alias("row_count"),
            F.expr("bigint(bit_count(bit_or(months))) AS file_count"),
            F.count("total_amount").alias("distinct_totals"),
        )
        .filter("row_count > 1")
    )


def implausible_valid_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report implausible trips that pass validation and so reach the mart."""
    return flag_implausible(read_landing_trips(spark, data_dir))


def partition_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each file's pickup months, showing why a partition filter is not a date filter."""
    return measure_contamination(read_landing_trips(spark, data_dir))


def fare_total_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each vendor's totals differ from their charges, and the net difference."""
    return check_totals(read_landing_trips(spark, data_dir))


def trip_key_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report trips recorded more than once, whether as duplicates, corrections or reversals."""
    return find_repeated_keys(read_landing_trips(spark, data_dir))
