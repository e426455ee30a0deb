"""Distribution drift in amounts and distances between consecutive monthly files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.functions.numbers import is_finite
from meterlake.layers.silver import read_delivery_trips, filter_valid_trips
from meterlake.operators.running import running_totals
from meterlake.sources.deliveries import require_landing_files
from meterlake.sources.schemas import union_all

MEASURES = ("fare_amount", "tip_amount", "total_amount", "trip_distance")


def measure_shifts(
    silver: DataFrame, months: Sequence[str], measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov distance between consecutive files in ``months``.

    ``max_gap`` is the largest difference between the empirical CDFs of the two files' valid trips,
    or null if either has no finite values. Trips are pre-aggregated to a count per distinct value,
    so a flat fare shared by a third of all trips becomes a single row.
    """
    month_array = F.lit(list(months)).cast("array<string>")
    trips = filter_valid_trips(silver).withColumn(
        "place", F.array_position(month_array, F.col("month"))
    )
    value_counts = _count_current_and_previous(trips, measures).filter(
        F.col("place").between(2, len(months))
    )
    cumulative_counts = running_totals(
        value_counts, ["place", "measure"], "value", ["current", "previous"]
    )
    current_cdf = F.try_divide("current_so_far", "current_total")
    previous_cdf = F.try_divide("previous_so_far", "previous_total")
    expected_comparisons = silver.sparkSession.range(
        2, len(months) + 1, numPartitions=1
    ).select(
        F.col("id").alias("place"), F.explode(F.lit(list(measures))).alias("measure")
    )
    return (
        union_all([cumulative_counts, expected_comparisons])
        .groupBy(
            F.element_at(month_array, F.col("place").cast("int")).alias("month"),
            "measure",
        )
        .agg(
            F.zeroifnull(F.max("current_total")).alias("value_count"),
            F.zeroifnull(F.max("previous_total")).alias("previous_count"),
            F.max(F.abs(current_cdf - previous_cdf)).alias("max_gap"),
        )
    )


def fare_distribution_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure month-over-month distribution drift to detect tariff or unit changes."""
    landing_files = require_landing_files(spark, data_dir)
    months = sorted(
        {landing_file.month for landing_file in landing_files if landing_file.month}
    )
    return measure_shifts(read_delivery_trips(spark, landing_files), months)


def _count_current_and_previous(trips: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Count each value in the ``current`` file (at position ``place``) and the ``previous`` one."""
    # Each file is used twice: as current in its own comparison and as previous in the next one.
    stack_sql = (
        "stack(2, place, count, 0L, place + 1, 0L, count) AS (place, current, previous)"
    )
    return (
        trips.unpivot("place", list(measures), "measure", "value")
        .filter(is_finite("value"))
        .groupBy("place", "measure", "value")
        .count()
        .selectExpr("measure", "value", stack_sql)
        .groupBy("place", "measure", "value")
        .agg(F.sum("current").alias("current"), F.sum("previous").alias("previous"))
    )
