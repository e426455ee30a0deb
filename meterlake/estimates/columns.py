"""Per-column sketches for approximate daily quantiles and distinct counts."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.functions.clock import trip_seconds
from meterlake.functions.numbers import finite_or_null
from meterlake.functions.sketches import distinct_estimate, distinct_sketch, fingerprint
from meterlake.layers.silver import read_reporting_trips
from meterlake.sources.deliveries import (
    LandingFile,
    read_landing_files,
    require_landing_files,
)
from meterlake.sources.schemas import (
    align_schemas,
    create_single_row_df,
    quoted,
    union_all,
)

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# The rank error of an approximate quantile is at most the value count divided by this accuracy.
QUANTILE_ACCURACY = 2000

# Pre-merge each file's partial sketches in this many groups so no single task receives them all.
MERGE_GROUPS = 256


def estimate_daily_quantiles(trips: DataFrame) -> DataFrame:
    """Estimate the daily median and tail quantiles of finite fares, distances and trip seconds.

    Every estimate is an observed value. Each task shuffles one bounded sketch per day and measure.
    """
    measures = {
        "fare_amount": finite_or_null("fare_amount"),
        "trip_distance": finite_or_null("trip_distance"),
        "seconds": trip_seconds().cast("double"),
    }
    probabilities = list(QUANTILES.values())
    agg_exprs = (
        F.struct(
            F.lit(name).alias("measure"),
            F.count(column).alias("value_count"),
            F.percentile_approx(column, probabilities, QUANTILE_ACCURACY).alias(
                "quantiles"
            ),
        )
        for name, column in measures.items()
    )
    return (
        trips.groupBy("pickup_date")
        .agg(F.array(*agg_exprs).alias("summaries"))
        .selectExpr("pickup_date", "inline(summaries)")
        .filter("value_count > 0")
        .withColumns(
            {name: F.col("quantiles")[index] for index, name in enumerate(QUANTILES)}
        )
        .drop("quantiles")
    )


def estimate_cardinalities(landed: Mapping[LandingFile, DataFrame]) -> DataFrame:
    """Return each column's non-null and approximate distinct counts, per file month and for 'all'.

    Each file is scanned once to build one sketch per column, and these are merged for the overall
    counts. Numeric types are widened first, so 1 in one file equals 1.0 in another.
    """
    aligned_dfs = align_schemas(list(landed.values()))
    column_names = aligned_dfs[0].columns
    months = [F.lit(landing_file.month) for landing_file in landed]
    # Add one all-null row per month so empty files still appear with zero counts.
    placeholder_df = create_single_row_df(aligned_dfs[0].sparkSession).select(
        F.explode(F.array(*months)).alias("_month")
    )
    monthly_dfs = [
        df.withColumn("_month", month) for df, month in zip(aligned_dfs, months)
    ]
    agg_exprs = (
        F.struct(
            F.lit(name.lower()).alias("column_name"),
            F.count(quoted(name)).alias("filled"),
            distinct_sketch(quoted(name)).alias("sketch"),
        )
        for name in column_names
    )
    return (
        union_all([*monthly_dfs, placeholder_df])
        .withColumns({name: fingerprint(quoted(name)) for name in column_names})
        .withColumn("_merge_group", F.spark_partition_id() % MERGE_GROUPS)
        .groupBy("_month", "_merge_group")
        .agg(F.array(*agg_exprs).alias("summaries"))
        .selectExpr("explode(array(_month, 'all')) AS month", "inline(summaries)")
        .groupBy("month", "column_name")
        .agg(
            F.sum("filled").alias("non_null_count"),
            distinct_estimate("sketch").alias("distinct_estimate"),
        )
    )


def approx_daily_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily fare, distance and duration quantiles, which are robust to meter outliers."""
    return estimate_daily_quantiles(read_reporting_trips(spark, data_dir))


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each landing column's cardinality to distinguish categorical codes from measures."""
    return estimate_cardinalities(
        read_landing_files(spark, require_landing_files(spark, data_dir))
    )
