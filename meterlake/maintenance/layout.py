"""Repartition silver by pickup month or compact its files, without changing the data."""

from __future__ import annotations

import logging
import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterlake.functions.clock import picked_up_in
from meterlake.layers.silver import read_landing_trips
from meterlake.operators.skew import repartition_for_write
from meterlake.session import temporary_settings
from meterlake.sources.deliveries import DEFAULT_YEAR
from meterlake.sources.lake import FILE_MONTH_COLUMNS, Lake, in_file_months
from meterlake.sources.schemas import union_all
from meterlake.sources.tables import VersionedTable

log = logging.getLogger(__name__)

ROWS_PER_FILE = 1_000_000

# Range boundaries are sampled, so leave headroom below the row limit to avoid small overflow files.
TARGET_FILL_RATIO = 0.85

_COMPACTION_SETTINGS = {
    # Prevent Spark from merging all single-file months into one task.
    "spark.sql.unionOutputPartitioning": "false",
    # Prevent the writer from replacing the sort by time with a sort by month (constant per task).
    "spark.sql.maxConcurrentOutputFileWriters": "2",
    # Reuse one generated class for the scans of all months.
    "spark.sql.codegen.useIdInClassName": "false",
}

_OUTSIDE_FILE_MONTH = "concat(year, '-', month) <> pickup_month"


def pickup_month(year: int) -> Column:
    """Return 'YYYY-MM' for pickups in ``year``, 'unknown' for null pickups, else 'other_year'.

    This bounds the partition count, since a faulty meter clock can produce any date.
    """
    labels = ", ".join(f"'{year:04d}-{month:02d}'" for month in range(1, 13))
    return (
        F.when(
            picked_up_in(year),
            F.expr(f"element_at(array({labels}), month(pickup_date))"),
        )
        .when(F.isnull("pickup_date"), "unknown")
        .otherwise("other_year")
    )


def pickup_day(year: int) -> Column:
    """Return 'YYYY-MM-DD' for pickups in ``year``, falling back to :func:`pickup_month`."""
    day = F.col("pickup_date").cast("string")
    return F.when(picked_up_in(year), day).otherwise(pickup_month(year))


def build_by_pickup_month(
    lake: Lake, silver: DataFrame, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Overwrite and return the lake's copy of silver partitioned by :func:`pickup_month`.

    Nearly all rows belong to their file month and are written without a shuffle. Only the rest are
    repartitioned, to avoid writing one small file per task in other months.
    """
    labeled_df = silver.withColumn("pickup_month", pickup_month(year))
    in_month_df = labeled_df.filter(f"NOT {_OUTSIDE_FILE_MONTH}")
    out_of_month_df = repartition_for_write(
        labeled_df.filter(_OUTSIDE_FILE_MONTH), ["pickup_month"]
    )
    table = lake.silver_table("by_pickup_month", partition_by=("pickup_month",))
    table.overwrite(in_month_df.union(out_of_month_df))
    return table.read()


def measure_pickup_months(df: DataFrame) -> DataFrame:
    """Return total, valid and out-of-file-month row counts and the time range per pickup month."""
    return df.groupBy("pickup_month").agg(
        F.count("*").alias("row_count"),
        F.count_if("is_valid_trip").alias("valid_rows"),
        F.expr(f"count_if({_OUTSIDE_FILE_MONTH}) AS moved_rows"),
        F.min("pickup_datetime").alias("first_pickup"),
        F.max("pickup_datetime").alias("last_pickup"),
    )


def compact(table: VersionedTable, rows_per_file: int = ROWS_PER_FILE) -> DataFrame:
    """Compact a silver table's fragmented month partitions into files sorted by pickup time.

    A month is skipped if its files do not overlap in time, none is oversized, and there are fewer
    than twice as many as needed. Other months are range-partitioned by time into nearly full files.
    Old files are kept until all new ones are written, so a failure cannot lose or duplicate rows.

    Returns each month's row count, valid row count and total amount after compaction, and its file
    count before and after.
    """
    current_table = table.current()
    current_table.recover()
    df = current_table.read()
    month_stats = _measure_months(df).toArrow()
    dfs_by_month = {}
    for stats in month_stats.to_pylist():
        max_files = 2 * math.ceil(stats["row_count"] / rows_per_file) - 1
        if (
            stats["files"] > max_files
            or stats["largest"] > rows_per_file
            or stats["overlaps"]
        ):
            key = stats["year"], stats["month"]
            num_files = min(
                math.ceil(stats["row_count"] / (TARGET_FILL_RATIO * rows_per_file)),
                max_files,
            )
            dfs_by_month[key] = _repartition_by_pickup_time(
                df.filter(in_file_months([key])), num_files
            )
    log.info(
        "Compacting %d of the %d months of %s",
        len(dfs_by_month),
        len(month_stats),
        table.path,
    )

    stats_after = stats_before = table.spark.createDataFrame(month_stats)
    if dfs_by_month:
        sorted_df = union_all(dfs_by_month.values()).sortWithinPartitions(
            "pickup_datetime"
        )
        with temporary_settings(table.spark, _COMPACTION_SETTINGS):
            current_table.replace_partitions(sorted_df, rows_per_file)
        is_rewritten = in_file_months(dfs_by_month)
        stats_after = stats_before.filter(~is_rewritten).union(
            _measure_months(current_table.read().filter(is_rewritten))
        )
    return (
        stats_after.drop("largest", "overlaps")
        .join(
            stats_before.selectExpr(*FILE_MONTH_COLUMNS, "files AS files_before"),
            list(FILE_MONTH_COLUMNS),
        )
        .selectExpr("* EXCEPT (files)", "files AS files_after")
    )


def silver_by_pickup_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write silver by pickup month to enable partition pruning by date; return partition stats."""
    partitioned_df = build_by_pickup_month(
        Lake.scratch(spark), read_landing_trips(spark, data_dir)
    )
    return measure_pickup_months(partitioned_df)


def _repartition_by_pickup_time(df: DataFrame, num_partitions: int) -> DataFrame:
    # Salt with the row's file (and its row index in Parquet) to split skewed pickup times.
    salted_df = df.withColumn("_place", F.xxhash64("_metadata"))
    return salted_df.repartitionByRange(
        num_partitions, "pickup_datetime", "_place"
    ).drop("_place")


def _measure_months(df: DataFrame) -> DataFrame:
    """Return each month's totals, file count, maximum rows per file and time range overlap count."""
    file_window = Window.partitionBy(*FILE_MONTH_COLUMNS).orderBy("first", "last")
    return (
        df.groupBy(*FILE_MONTH_COLUMNS, "_metadata.file_name")
        .agg(
            F.count("*").alias("rows"),
            F.count_if("is_valid_trip").alias("valid_rows"),
            F.sum("total_amount").alias("amount"),
            F.min("pickup_datetime").alias("first"),
            F.max("pickup_datetime").alias("last"),
        )
        .withColumn("is_overlap", F.lag("last").over(file_window) > F.col("first"))
        .groupBy(*FILE_MONTH_COLUMNS)
        .agg(
            F.sum("rows").alias("row_count"),
            F.sum("valid_rows").alias("valid_rows"),
            F.zeroifnull(F.sum("amount")).alias("amount"),
            F.count("*").alias("files"),
            F.max("rows").alias("largest"),
            F.count_if("is_overlap").alias("overlaps"),
        )
    )
