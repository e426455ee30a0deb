"""Check landing files for completeness and validity, and plan the remaining downloads.

These jobs read a file listing without opening any trip files. Per-folder jobs pre-aggregate before
the shuffle and keep at most one value per month, so they scale to folders of any size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.functions import files
from meterlake.functions.clock import month_label
from meterlake.sources.deliveries import (
    DEFAULT_MONTHS,
    DEFAULT_SERVICE,
    DEFAULT_YEAR,
    EMPTY_FILE_MAX_BYTES,
    build_monthly_file_name,
)
from meterlake.sources.listing import read_file_listing

_PERIOD_IN_PATH = r"_([0-9]{4})-([0-9]{2})\.parquet"

# Yellow taxi columns required by silver and gold, and the accepted timestamp types.
REQUIRED_TIMESTAMP_COLUMNS = ("tpep_pickup_datetime", "tpep_dropoff_datetime")
REQUIRED_COLUMNS = (
    *REQUIRED_TIMESTAMP_COLUMNS,
    "PULocationID",
    "DOLocationID",
    "passenger_count",
    "trip_distance",
    "fare_amount",
    "total_amount",
    "tip_amount",
    "payment_type",
)
TIMESTAMP_TYPES = ("timestamp", "timestamp_ntz")

# A file written more than this many days after month end has missed the next monthly run.
LATE_AFTER_DAYS = 31


def plan_fetches(
    listing: DataFrame,
    service: str = DEFAULT_SERVICE,
    year: int = DEFAULT_YEAR,
    months: Sequence[int] = DEFAULT_MONTHS,
) -> DataFrame:
    """Assign 'skip', 'fetch' or 'refetch' to each expected monthly file in each folder.

    Files missing from the listing are fetched. Files too small to contain trips are refetched.
    """
    file_name_col = files.file_name()
    expected_files = (
        F.struct(
            F.lit(expected_name).alias("file_name"),
            F.max(F.when(file_name_col == expected_name, F.col("size_bytes"))).alias(
                "size_bytes"
            ),
        )
        for expected_name in (
            build_monthly_file_name(service, year, month)
            for month in sorted(set(months))
        )
    )
    action_sql = f"""CASE WHEN size_bytes IS NULL THEN 'fetch'
                      WHEN size_bytes <= {EMPTY_FILE_MAX_BYTES} THEN 'refetch'
                      ELSE 'skip' END"""
    return (
        listing.groupBy(files.folder().alias("folder"))
        .agg(F.array(*expected_files).alias("expected"))
        .select("folder", F.inline("expected"))
        .withColumn("action", F.expr(action_sql))
    )


def classify_files(
    listing: DataFrame, service: str = DEFAULT_SERVICE, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Flag whether each file is selected for ingestion and large enough, and parse its period.

    The three are computed independently, which exposes unexpected files such as a selected copy
    with no month in its name. For those, ``year`` and ``month`` are empty strings, never null.
    """
    return listing.select(
        "file_path",
        files.file_name().alias("file_name"),
        "size_bytes",
        files.is_selected(service, year).alias("selected"),
        F.expr(f"size_bytes > {EMPTY_FILE_MAX_BYTES} AS large_enough"),
        F.regexp_extract("file_path", _PERIOD_IN_PATH, 1).alias("year"),
        F.regexp_extract("file_path", _PERIOD_IN_PATH, 2).alias("month"),
    )


def find_gaps(
    listing: DataFrame, year: int = DEFAULT_YEAR, month: int = max(DEFAULT_MONTHS)
) -> DataFrame:
    """Find contiguous ranges of missing or empty months for each folder and service.

    Files are expected for every month from the earliest listed one through ``year`` and ``month``.
    """
    # Index months from January of year 0 so that gaps can span year boundaries.
    last_month_index = 12 * year + month - 1
    history_df = (
        listing.filter(files.is_monthly())
        .select(
            files.folder().alias("folder"),
            files.monthly_service().alias("service_type"),
            files.monthly_period().alias("period"),
            "size_bytes",
        )
        .withColumn(
            "number",
            F.expr(
                "12 * try_cast(left(period, 4) AS INT) + try_cast(right(period, 2) AS INT) - 1"
            ),
        )
        .filter(f"number <= {last_month_index}")
        .groupBy("folder", "service_type")
        .agg(
            F.min("number").alias("earliest"),
            F.expr(
                f"collect_set(IF(size_bytes > {EMPTY_FILE_MAX_BYTES}, number, NULL)) AS delivered"
            ),
        )
    )
    # Gaps lie between delivered months. Sentinels at both ends catch leading and trailing gaps.
    gaps_sql = f"""inline(zip_with(
        array_prepend(sort_array(delivered), earliest - 1),
        array_append(sort_array(delivered), {last_month_index + 1}),
        (before, after) -> struct(before + 1 AS start, after - 1 AS stop)
    ))"""
    return (
        history_df.selectExpr("folder", "service_type", gaps_sql)
        .filter("start <= stop")
        .select(
            "folder",
            "service_type",
            _format_month("start").alias("first_month"),
            _format_month("stop").alias("last_month"),
            F.expr("stop - start + 1 AS months"),
        )
    )


def admit_files(listing: DataFrame) -> DataFrame:
    """Label each yellow taxi file 'ok' or with the first issue that would break or corrupt a load.

    The checks, in order, are 'too_small', 'unreadable', 'duplicate_column', 'missing_column' and
    'wrong_type'. ``missing_columns`` is populated for any verdict, provided the schema is known.
    """
    missing_columns_sql = ", ".join(
        f"IF(array_contains(names, '{name.lower()}'), NULL, '{name}')"
        for name in REQUIRED_COLUMNS
    )
    type_mismatch_sql = " OR ".join(
        f"get(dtypes, int(array_position(names, '{ts_col}')) - 1) NOT IN {TIMESTAMP_TYPES}"
        for ts_col in REQUIRED_TIMESTAMP_COLUMNS
    )
    validation_status = (
        F.when(F.col("size_bytes") <= EMPTY_FILE_MAX_BYTES, "too_small")
        .when(F.isnull("names"), "unreadable")
        .when(F.size(F.array_distinct("names")) < F.size("names"), "duplicate_column")
        .when(F.col("missing_columns") != "", "missing_column")
        .when(F.expr(type_mismatch_sql), "wrong_type")
        .otherwise("ok")
    )
    return (
        listing.filter(files.matches_file_prefix("yellow_tripdata_"))
        .withColumn("entries", files.schema_entries())
        .withColumns(
            {
                "names": files.lowercase_column_names("entries"),
                "dtypes": F.col("entries.dtype"),
            }
        )
        .withColumn(
            "missing_columns",
            F.expr(f"IF(names IS NULL, NULL, concat_ws(',', {missing_columns_sql}))"),
        )
        .select("file_path", validation_status.alias("verdict"), "missing_columns")
    )


def measure_timeliness(
    listing: DataFrame, late_after_days: int = LATE_AFTER_DAYS
) -> DataFrame:
    """Summarize the delay in days from month end to file modification, per folder and service.

    Only monthly files above the size threshold are included. A premature file was last modified
    before its month ended, so it cannot be complete even if it passes every other check.
    """
    month_end = F.last_day(files.monthly_period().try_cast("date"))
    delay = F.col("delay")
    return (
        listing.filter(
            files.is_monthly() & (F.col("size_bytes") > EMPTY_FILE_MAX_BYTES)
        )
        .withColumn("month_end", month_end)
        .withColumn("delay", F.datediff(F.col("modified_at").cast("date"), "month_end"))
        .groupBy(
            files.folder().alias("folder"),
            files.monthly_service().alias("service_type"),
        )
        .agg(
            F.count("*").alias("files"),
            month_label("max(month_end)").alias("latest_month"),
            F.avg(delay).alias("avg_delay_days"),
            F.max(delay).alias("max_delay_days"),
            F.count_if(delay > late_after_days).alias("late_files"),
            F.count_if(delay <= 0).alias("premature_files"),
        )
    )


def landing_fetch_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fetch plan for each listed folder, avoiding redundant downloads."""
    return plan_fetches(read_file_listing(spark, data_dir))


def landing_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each listed file by the ingestion rules to spot unexpected files before loading."""
    return classify_files(read_file_listing(spark, data_dir))


def landing_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the missing month ranges to backfill for each listed folder."""
    return find_gaps(read_file_listing(spark, data_dir))


def landing_admission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each listed yellow taxi file to catch bad files before they break a load."""
    return admit_files(read_file_listing(spark, data_dir))


def landing_timeliness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report file arrival delays per listed folder to show which ones delay the monthly run."""
    return measure_timeliness(read_file_listing(spark, data_dir))


def _format_month(month_index_col: str) -> Column:
    return F.expr(
        f"concat({month_index_col} DIV 12, '-', lpad({month_index_col} % 12 + 1, 2, '0'))"
    )
