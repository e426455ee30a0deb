"""Diff reissued monthly files, overwrite their partitions and report the impact on the mart."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.layers.gold import scratch_lake_with_silver
from meterlake.layers.silver import (
    NATURAL_KEY,
    ROUTE_COLUMNS,
    TIMESTAMP_COLUMNS,
    read_delivery_trips,
    with_standard_names,
)
from meterlake.maintenance.incremental import apply_deliveries
from meterlake.sources.deliveries import (
    LandingFile,
    read_landing_files,
    require_landing_files,
)
from meterlake.sources.lake import Lake
from meterlake.sources.schemas import align_schemas, quoted

log = logging.getLogger(__name__)


def diff_rows(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return distinct rows whose occurrence counts, ``old_copies`` and ``new_copies``, differ.

    Columns are matched case-insensitively and use the name with fewer uppercase letters. Numbers
    are compared as doubles. One aggregation replaces two ``exceptAll`` calls, and duplicate rows
    are combined before the shuffle.
    """
    sorted_names = sorted(
        old_df.columns + new_df.columns, key=lambda name: sum(map(str.islower, name))
    )
    canonical_names = {name.lower(): name for name in sorted_names}
    old_df, new_df = align_schemas([old_df, new_df])
    old_df = old_df.toDF(*(canonical_names[name.lower()] for name in old_df.columns))
    return (
        old_df.withColumn("_is_new", F.lit(False))
        .union(new_df.withColumn("_is_new", F.lit(True)))
        .groupBy(*map(quoted, old_df.columns))
        .agg(
            F.count_if(~F.col("_is_new")).alias("old_copies"),
            F.count_if("_is_new").alias("new_copies"),
        )
        .filter("old_copies <> new_copies")
    )


def explain_differences(diff_df: DataFrame) -> DataFrame:
    """Group the output of :func:`diff_rows` by trip and classify each change.

    ``change`` is 'corrected' if the trip has both removed and added rows, in which case
    ``changed_columns`` lists the columns that differ. Otherwise it is 'withdrawn' or 'added', which
    includes removing or adding a duplicate. ``total_change`` is the net change in ``total_amount``.
    """
    standardized_df = with_standard_names(diff_df)
    value_columns = standardized_df.drop(
        *NATURAL_KEY, "old_copies", "new_copies"
    ).columns
    changed_columns = (
        F.when(_has_multiple_values(quoted(name)), name) for name in value_columns
    )
    count_delta = F.col("new_copies") - F.col("old_copies")
    change_type = (
        F.when(F.col("added_rows") == 0, "withdrawn")
        .when(F.col("withdrawn_rows") == 0, "added")
        .otherwise("corrected")
    )
    return (
        standardized_df.groupBy(*NATURAL_KEY)
        .agg(
            F.sum(F.greatest(-count_delta, F.lit(0))).alias("withdrawn_rows"),
            F.sum(F.greatest(count_delta, F.lit(0))).alias("added_rows"),
            F.zeroifnull(F.sum(count_delta * F.col("total_amount"))).alias(
                "total_change"
            ),
            F.concat_ws(",", *changed_columns).alias("changed_columns"),
        )
        .withColumn("change", change_type)
        .withColumn(
            "changed_columns", F.expr("IF(change = 'corrected', changed_columns, NULL)")
        )
    )


def replace_month(lake: Lake, reissue: LandingFile) -> None:
    """Overwrite one file month's silver partition with its reissue, regardless of trip dates.

    Only that partition is written, and the old rows are kept until the write completes, so a failed
    job is safe to retry. Files from another service are rejected.
    """
    if not reissue.month:
        raise ValueError(
            f"The name {reissue.name} does not say which month it replaces"
        )
    silver = lake.silver.current()
    lake.admit([reissue])
    trips = read_delivery_trips(lake.spark, [reissue])
    if trips.isEmpty():
        silver.empty_partition(year=reissue.year, month=reissue.month)
    else:
        silver.replace_partitions(trips)
    log.info(
        "Replaced %s-%s in silver with %s", reissue.year, reissue.month, reissue.name
    )


def compare_marts(old_mart: DataFrame, new_mart: DataFrame) -> DataFrame:
    """Classify each day in either mart as 'added', 'removed', 'restated' or 'unchanged'."""

    def select_metrics(mart: DataFrame, prefix: str) -> DataFrame:
        return mart.selectExpr(
            "pickup_date",
            f"total_trips AS {prefix}_trips",
            f"total_revenue AS {prefix}_revenue",
        )

    status_sql = """CASE WHEN old_trips IS NULL THEN 'added'
                     WHEN new_trips IS NULL THEN 'removed'
                     WHEN old_trips = new_trips AND old_revenue <=> new_revenue THEN 'unchanged'
                     ELSE 'restated' END AS status"""
    return (
        select_metrics(old_mart, "old")
        .join(select_metrics(new_mart, "new"), "pickup_date", "full")
        .selectExpr(
            "pickup_date",
            status_sql,
            "old_trips",
            "new_trips",
            "old_revenue",
            "new_revenue",
        )
    )


def reissue_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows the latest reissue would add or remove, for review before applying it."""
    reissue = require_landing_files(spark, data_dir, kind="reissue")[-1]
    originals_by_month = {
        file.month: file for file in require_landing_files(spark, data_dir)
    }
    if reissue.month not in originals_by_month:
        raise FileNotFoundError(
            f"{data_dir} has no monthly file that {reissue.name} replaces"
        )
    return diff_rows(
        *read_landing_files(
            spark, [originals_by_month[reissue.month], reissue]
        ).values()
    )


def reissue_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change type and changed columns for each trip affected by the latest reissue."""
    return explain_differences(reissue_diff(spark, data_dir))


def silver_month_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver, overwrite each reissued month and return the trips."""
    lake = scratch_lake_with_silver(spark, data_dir)
    for reissue in require_landing_files(spark, data_dir, kind="reissue"):
        replace_month(lake, reissue)
    corrected_columns = ("RatecodeID", "tip_amount", "total_amount")
    return lake.silver.read().select(
        "month", *TIMESTAMP_COLUMNS, *ROUTE_COLUMNS, *corrected_columns, "is_valid_trip"
    )


def gold_version_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the mart before and after the reissues, and report which days changed."""
    lake = Lake.scratch(spark)
    old_version = apply_deliveries(lake, require_landing_files(spark, data_dir))
    new_version = apply_deliveries(
        lake, require_landing_files(spark, data_dir, kind="reissue")
    )
    return compare_marts(
        lake.incremental_mart.read(old_version), lake.incremental_mart.read(new_version)
    )


def _has_multiple_values(column: str) -> Column:
    """Return an aggregate testing for multiple values in ``column``, counting null as a value."""
    return F.expr(
        f"min({column}) <> max({column}) OR count({column}) NOT IN (0, count(*))"
    )
