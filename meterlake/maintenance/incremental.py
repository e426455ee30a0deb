"""Incrementally update bronze and the daily mart, reading only new files."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.layers.bronze import append_bronze
from meterlake.layers.gold import (
    DAILY_KEYS,
    merge_totals,
    daily_totals,
    compute_mart_metrics,
)
from meterlake.layers.silver import read_delivery_trips, filter_valid_trips
from meterlake.operators.upsert import merge_into
from meterlake.sources.deliveries import LandingFile, require_landing_files
from meterlake.sources.lake import FILE_MONTH_COLUMNS, Lake
from meterlake.sources.schemas import union_all

# Columns monitored for schema drift: one changed its spelling and the other was added later.
WATCHED_COLUMNS = ("airport_fee", "cbd_fee")


def describe_append(
    bronze: DataFrame,
    input_files: Sequence[LandingFile],
    rows_added: Mapping[LandingFile, int],
    watched_columns: Sequence[str] = WATCHED_COLUMNS,
) -> DataFrame:
    """Report whether each input file was loaded or skipped, with its month's bronze row counts."""
    bronze_columns = {name.lower() for name in bronze.columns}
    return union_all(
        bronze.filter(f"year = '{file.year}' AND month = '{file.month}'").selectExpr(
            f"'{file.month}' AS month",
            f"'{'loaded' if file in rows_added else 'skipped'}' AS action",
            f"{rows_added.get(file, 0)}L AS rows_added",
            "count(*) AS rows_stored",
            *(
                f"count({name if name in bronze_columns else 'NULL'}) AS {name}_rows"
                for name in watched_columns
            ),
        )
        for file in input_files
    )


def apply_deliveries(lake: Lake, deliveries: Sequence[LandingFile]) -> int:
    """Upsert new or reissued monthly files into the incremental mart and return its new version.

    Only ``deliveries`` are read. Contributions from other files come from a ledger of totals per
    file month and day, so late-arriving trips do not require rescanning earlier months.

    Days that a replaced file no longer covers stay in the ledger as zero-trip tombstones. This lets
    the merge find and delete them, even if the job fails between its two writes and is rerun.
    """
    lake.admit(deliveries)
    ledger = lake.mart("daily_totals_by_file")
    keys = (*FILE_MONTH_COLUMNS, *DAILY_KEYS)
    in_batch = F.concat(*FILE_MONTH_COLUMNS).isin(
        [file.year + file.month for file in deliveries]
    )

    totals = daily_totals(
        filter_valid_trips(read_delivery_trips(lake.spark, deliveries)), keys
    )
    if ledger.exists():
        existing_totals = ledger.read()
        tombstones = existing_totals.filter(in_batch).selectExpr(
            *keys, "0L AS total_trips"
        )
        totals = merge_totals(
            union_all([totals, existing_totals.filter(~in_batch), tombstones]), keys
        )
    ledger.overwrite(totals)

    totals_by_day = merge_totals(
        ledger.read()
        .withColumn("touched", in_batch.cast("int"))
        .drop(*FILE_MONTH_COLUMNS)
    )
    changes = compute_mart_metrics(totals_by_day.filter("touched > 0"))
    return merge_into(
        lake.incremental_mart, changes, DAILY_KEYS, keep="total_trips > 0"
    )


def bronze_incremental_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate three scheduled bronze appends to show that the load is idempotent.

    The first run excludes the latest file in ``data_dir``, the second includes it, and the third
    finds no new files.
    """
    lake = Lake.scratch(spark)
    landing_files = require_landing_files(spark, data_dir)
    reports = []
    for run, input_files in enumerate(
        [landing_files[:-1], landing_files, landing_files], start=1
    ):
        if input_files:
            rows_added = append_bronze(lake, input_files)
            report = describe_append(lake.bronze.read(), input_files, rows_added)
            reports.append(report.selectExpr(f"{run} AS run", "*"))
    return union_all(reports)


def gold_incremental_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mart by upserting one file at a time, reissues last, reading each file once."""
    lake = Lake.scratch(spark)
    for kind in ("tripdata", "reissue"):
        for file in require_landing_files(spark, data_dir, kind=kind):
            apply_deliveries(lake, [file])
    return lake.incremental_mart.read()
