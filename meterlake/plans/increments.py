"""Incremental version of the monthly job that processes only new files.

A full refresh rewrites the whole year in every layer. Here each layer compares its latest load of
each file month with the upstream layer and processes only the months that have changed. Load stats
are derived from the lineage columns, so they stay correct even if another job modifies a table.
They are recorded when a month is written and reused while that month's files are unchanged, so a
run with no new data lists directories without scanning any trips.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.functions.clock import picked_up_in
from meterlake.layers.bronze import append_bronze
from meterlake.layers.gold import (
    DAILY_KEYS,
    merge_totals,
    daily_totals,
    compute_mart_metrics,
    publish_mart,
)
from meterlake.layers.silver import build_silver, to_silver, filter_valid_trips
from meterlake.plans.refresh import Stages, monthly_stages
from meterlake.sources.deliveries import (
    DEFAULT_MONTHS,
    DEFAULT_SERVICE,
    DEFAULT_YEAR,
    LandingFile,
    require_landing_files,
)
from meterlake.sources.lake import FILE_MONTH_COLUMNS, Lake, Month, in_file_months
from meterlake.sources.loads import (
    EMPTY_LOAD_STATS,
    LoadStats,
    get_month_fingerprints,
    record_load_stats,
    read_load_stats,
)
from meterlake.sources.tables import Table

log = logging.getLogger(__name__)


def extend_silver(lake: Lake) -> None:
    """Load the months that are missing, stale or incomplete in silver from bronze.

    A month replaced by a reissued file has a newer load than bronze, so it is not overwritten.
    """
    # Silver keeps every bronze row and its lineage, so bronze's load stats can be reused.
    bronze_loads = _get_latest_loads(lake.bronze.current())
    if not lake.silver.exists():
        build_silver(lake)
        record_load_stats(lake.silver.current(), bronze_loads)
    silver = lake.silver.current()
    silver_loads = _get_latest_loads(silver)
    pending_months = sorted(
        month
        for month, load in bronze_loads.items()
        if load > silver_loads.get(month, EMPTY_LOAD_STATS)
    )
    log.info(
        "Months to bring to silver: %s",
        ", ".join(map("-".join, pending_months)) or "none",
    )
    if not pending_months:
        return
    silver.replace_partitions(
        to_silver(lake.bronze.read().filter(in_file_months(pending_months)))
    )
    for month in pending_months:
        if not bronze_loads[month].rows:
            silver.empty_partition(**dict(zip(FILE_MONTH_COLUMNS, month)))
    record_load_stats(silver, {month: bronze_loads[month] for month in pending_months})


def extend_published_mart(
    lake: Lake, year: int = DEFAULT_YEAR, table_name: str | None = None
) -> DataFrame:
    """Publish and return the mart for ``year``, re-aggregating only the changed silver months.

    Exact daily totals for unchanged months are read from the ledger table, so the result matches a
    full rebuild even when late-arriving trips update earlier days.
    """
    ledger = lake.mart_ledger
    load_versions = {
        month: str(tuple(load))
        for month, load in _get_latest_loads(lake.silver.current()).items()
    }
    unchanged_months = []
    if ledger.exists():
        ledger_versions = (
            ledger.read().select(*FILE_MONTH_COLUMNS, "load").distinct().collect()
        )
        unchanged_months = [
            tuple(month)
            for *month, version in ledger_versions
            if load_versions.get(tuple(month)) == version
        ]
    log.info(
        "Summing %d of silver's %d months",
        len(load_versions) - len(unchanged_months),
        len(load_versions),
    )

    changed_trips = filter_valid_trips(
        lake.silver.read().filter(~in_file_months(unchanged_months))
    )
    version_exprs = (
        F.when(in_file_months([month]), version)
        for month, version in load_versions.items()
    )
    totals = daily_totals(changed_trips, (*FILE_MONTH_COLUMNS, *DAILY_KEYS))
    totals = totals.withColumn("load", F.coalesce(*version_exprs, F.lit("")))
    if unchanged_months:
        totals = totals.unionByName(
            ledger.read().filter(in_file_months(unchanged_months))
        )
    ledger.overwrite(totals)
    merged_totals = merge_totals(
        ledger.read().filter(picked_up_in(year)).drop(*FILE_MONTH_COLUMNS, "load")
    )
    return publish_mart(lake, compute_mart_metrics(merged_totals), table_name)


def extend_layers(
    lake: Lake, landing_files: Sequence[LandingFile], year: int = DEFAULT_YEAR
) -> DataFrame:
    """Incrementally load new ``landing_files`` into bronze and silver; return the updated mart."""
    append_bronze(lake, landing_files)
    extend_silver(lake)
    return extend_published_mart(lake, year)


def incremental_stages(
    lake: Lake,
    landing_dir: str,
    service: str = DEFAULT_SERVICE,
    year: int = DEFAULT_YEAR,
    months: Sequence[int] = DEFAULT_MONTHS,
    source_url: str | None = None,
    table_name: str | None = None,
) -> Stages:
    """Return the monthly job's stages, with incremental loads in place of full overwrites."""
    spark = lake.spark
    return {
        **monthly_stages(lake, landing_dir, service, year, months, source_url),
        "bronze": lambda: append_bronze(
            lake, require_landing_files(spark, landing_dir, service, year)
        ),
        "silver": lambda: extend_silver(lake),
        "gold": lambda: extend_published_mart(lake, year, table_name),
    }


def monthly_refresh_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all layers without the latest file, then load it incrementally and return the mart."""
    lake = Lake.scratch(spark)
    landing_files = require_landing_files(spark, data_dir)
    for batch in filter(None, [landing_files[:-1], landing_files]):
        extend_layers(lake, batch)
    return lake.published_mart.read().orderBy("pickup_date")


def _get_latest_loads(table: Table) -> dict[Month, LoadStats]:
    """Return the latest load stats per file month, scanning only months without recorded stats."""
    fingerprints = get_month_fingerprints(table)
    load_stats = read_load_stats(table, fingerprints)
    if changed_months := fingerprints.keys() - load_stats.keys():
        latest_ingestion = F.unix_micros(F.max("ingestion_timestamp"))
        changed_df = table.read().filter(in_file_months(changed_months))
        stats_df = changed_df.groupBy(*FILE_MONTH_COLUMNS).agg(
            latest_ingestion, F.count("*")
        )
        computed_stats = {
            (year, month): LoadStats(*values)
            for year, month, *values in stats_df.collect()
        }
        load_stats = record_load_stats(
            table,
            dict.fromkeys(changed_months, EMPTY_LOAD_STATS) | computed_stats,
            fingerprints,
        )
    return load_stats
