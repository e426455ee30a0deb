"""Iterative sigma clipping: remove values far from their group's mean until no outliers remain.

A naive implementation needs one scan per iteration or sends a whole group to one task. Instead,
Spark reduces each group to a bounded-size histogram with the count, min, max, mean and variance of
each bucket, and a task iterates on that. This is exact as long as the clipping bounds fall between
buckets, which always holds for multiples of 0.01 up to 1,000. When a bound falls inside a bucket,
the task stops and Spark builds a new histogram from the values within the bounds.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.functions.numbers import is_finite
from meterlake.operators.skew import broadcast_if_small
from meterlake.sources.storage import checkpoint_dataframe

DEVIATIONS = 3.0

# Prevents floating-point error from trimming a group whose values are all equal.
SLACK = 1e-6

# One bucket per 0.01 up to 1,000 and per 0.8% beyond: under 400,000 buckets cover all doubles.
_BUCKET_EXPR = """IF(abs(value) <= 1000,
              rint(100 * value),
              signum(value) * (100000 + floor(128 * ln(abs(value)))))"""
_BUCKET_STATS = ("count", "smallest", "largest", "mean", "variance")


def trim_outliers(
    df: DataFrame,
    key: str,
    value_col: str,
    num_stddevs: float = DEVIATIONS,
    tolerance: float = SLACK,
) -> DataFrame:
    """Sigma-clip ``value_col`` per ``key`` and summarize the remaining values.

    Returns ``value_count``, ``kept_count``, ``passes``, ``kept_mean`` and ``kept_max`` per key.
    Each pass drops all finite values more than ``num_stddevs`` sample standard deviations plus
    ``tolerance`` from the mean of the remaining values. ``passes`` counts the passes that dropped
    at least one value, and there is no iteration limit. Keys must not be null.
    """
    values = df.selectExpr(key, f"double({value_col}) AS value").filter(
        is_finite("value")
    )
    initial_values = values.selectExpr("*", "0 AS passes", "0L AS value_count")
    groups = checkpoint_dataframe(
        _sigma_clip(initial_values, key, num_stddevs, tolerance)
    )
    while pending_count := groups.filter("NOT finished").count():
        bounds = broadcast_if_small(groups.filter("NOT finished"), pending_count)
        remaining = values.join(bounds, key).filter("value BETWEEN low AND high")
        updated_groups = _sigma_clip(remaining, key, num_stddevs, tolerance)
        groups = checkpoint_dataframe(groups.filter("finished").union(updated_groups))
    return groups.select(
        key, "value_count", "kept_count", "passes", "kept_mean", "kept_max"
    )


def _sigma_clip(
    values: DataFrame, key: str, num_stddevs: float, tolerance: float
) -> DataFrame:
    """Clip each group until it converges (``finished``) or ``low`` or ``high`` splits a bucket."""

    def clip_histogram(buckets: pa.Table) -> pa.Table:
        buckets = buckets.sort_by("cell")
        [first_row] = buckets.slice(0, 1).to_pylist()
        passes = first_row["passes"]
        bucket_stats = np.column_stack(
            [buckets[stat].to_numpy() for stat in _BUCKET_STATS]
        )
        value_count = first_row["value_count"] or int(bucket_stats[:, 0].sum())
        while True:
            counts, mins, maxs, means, variances = bucket_stats.T
            mean = np.average(means, weights=counts)
            sum_squares = np.dot(counts, variances + (means - mean) ** 2)
            threshold = (
                num_stddevs * np.sqrt(sum_squares / max(counts.sum() - 1, 1))
                + tolerance
            )
            low = max(mins.min(), mean - threshold)
            high = min(maxs.max(), mean + threshold)
            in_bounds = (mins >= low) & (maxs <= high)
            if in_bounds.all():
                break
            passes += 1
            if not (in_bounds | (maxs < low) | (mins > high)).all():
                break
            bucket_stats = bucket_stats[in_bounds]
        result = {
            key: buckets[key].slice(0, 1),
            "value_count": [value_count],
            "kept_count": [int(counts.sum())],
            "passes": pa.array([passes], pa.int32()),
            "kept_mean": [mean],
            "kept_max": [maxs.max()],
            "low": [low],
            "high": [high],
            "finished": [in_bounds.all()],
        }
        return pa.table(result)

    schema = f"""{key} {values.schema[key].dataType.simpleString()}, value_count BIGINT,
                 kept_count BIGINT, passes INT, kept_mean DOUBLE, kept_max DOUBLE,
                 low DOUBLE, high DOUBLE, finished BOOLEAN"""
    return (
        values.groupBy(key, "passes", "value_count", F.expr(_BUCKET_EXPR).alias("cell"))
        .agg(
            F.count("*").alias("count"),
            F.min("value").alias("smallest"),
            F.max("value").alias("largest"),
            F.expr("least(greatest(avg(value), min(value)), max(value)) AS mean"),
            F.var_pop("value").alias("variance"),
        )
        .groupBy(key)
        .applyInArrow(clip_histogram, schema)
    )
