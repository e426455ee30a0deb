"""Exact medians for groups of any size.

Spark's ``median`` collects a group's values in one task. This operator uses histograms instead:
the first pass counts each group's values in narrow buckets to locate the median bucket, and the
second pass examines only that bucket. Both passes aggregate before they shuffle. If the median
bucket is still too large to sort, it is split repeatedly until it is small enough. Small integers
each have their own bucket, so their medians need no second pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.operators.skew import broadcast_if_small
from meterlake.sources.storage import checkpoint_dataframe

# Maximum number of distinct values per group to sort in a single task.
SORT_LIMIT = 1_000_000

# Three order-preserving bucketing expressions. The first starts a bucket every 0.8% and at every
# integer up to 20,000, which covers all doubles in about 200,000 buckets.
_BY_MAGNITUDE = """floor(128 * signum(value) * log1p(abs(value)))
                   + floor(least(greatest(value, 0), 20000))"""
_BY_POSITION_IN_RANGE = "floor(1024 * ((value - low) / (high - low)))"
_BY_VALUE = "value"


def compute_middle_values(
    df: DataFrame, keys: Sequence[str], value_col: str, sort_limit: int = SORT_LIMIT
) -> DataFrame:
    """Return ``value_count``, ``lower_middle`` and ``upper_middle`` for each group of ``keys``.

    The median is the mean of the two middle values, which are equal for an odd count. Null, NaN
    and infinite values are ignored. Keys must not be null.
    """
    candidates = df.selectExpr(
        *keys, f"double({value_col}) AS value", "1L AS weight"
    ).filter("abs(value) < double('inf')")
    ranges = checkpoint_dataframe(
        _find_median_ranges(_build_initial_histogram(candidates, keys), keys)
    )
    while True:
        unresolved_ranges = ranges.filter("undecided")
        group_count, max_candidates = unresolved_ranges.selectExpr(
            "count(*)", "max(candidates)"
        ).first()
        if not group_count:
            break
        bounds = broadcast_if_small(unresolved_ranges, group_count)
        candidates = (
            candidates.select(*keys, "value", "weight")
            .join(bounds, list(keys))
            .filter("value BETWEEN low AND high")
            .groupBy(*keys, "value_count", "below", "low", "high", "value")
            .agg(F.sum("weight").alias("weight"))
        )
        if max_candidates <= sort_limit:
            ranges = _refine_ranges(ranges, candidates, keys, _BY_VALUE)
            break
        candidates = checkpoint_dataframe(candidates)
        ranges = checkpoint_dataframe(
            _refine_ranges(ranges, candidates, keys, _BY_POSITION_IN_RANGE)
        )
    return ranges.selectExpr(
        *keys, "value_count", "low AS lower_middle", "high AS upper_middle"
    )


def _build_histogram(
    candidates: DataFrame, keys: Sequence[str], bucket_expr: str
) -> DataFrame:
    return candidates.groupBy(*keys, F.expr(bucket_expr).alias("bucket")).agg(
        F.sum("weight").alias("weight"),
        F.count("*").alias("candidates"),
        F.min("value").alias("smallest"),
        F.max("value").alias("largest"),
    )


def _build_initial_histogram(candidates: DataFrame, keys: Sequence[str]) -> DataFrame:
    return _build_histogram(candidates, keys, _BY_MAGNITUDE).selectExpr(
        "*",
        f"sum(weight) OVER (PARTITION BY {', '.join(keys)}) AS value_count",
        "0L AS below",
    )


def _refine_ranges(
    ranges: DataFrame, candidates: DataFrame, keys: Sequence[str], bucket_expr: str
) -> DataFrame:
    histogram = _build_histogram(
        candidates, [*keys, "value_count", "below"], bucket_expr
    )
    return ranges.filter("NOT undecided").unionByName(
        _find_median_ranges(histogram, keys)
    )


def _find_median_ranges(histogram: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Find each group's median range, ``low`` to ``high``, and the count of values ``below`` it.

    A range is resolved when it holds a single value or the median falls exactly between two
    buckets. Its bounds are then the two middle values.
    """
    cumulative_count = (
        f"below + sum(weight) OVER (PARTITION BY {', '.join(keys)} ORDER BY bucket)"
    )
    return (
        histogram.selectExpr("*", f"{cumulative_count} AS through")
        .filter("2 * through >= value_count AND 2 * (through - weight) <= value_count")
        .groupBy(*keys, "value_count")
        .agg(
            F.expr("min(through - weight) AS below"),
            F.expr("least(min(largest), max(smallest)) AS low"),
            F.expr("greatest(min(largest), max(smallest)) AS high"),
            F.max("candidates").alias("candidates"),
            F.expr("max(smallest) < min(largest) AS undecided"),
        )
    )
