"""Remove rows loaded from faulty part files from bronze, silver and the published mart."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from meterlake.functions.numbers import as_id
from meterlake.plans.increments import extend_published_mart
from meterlake.sources import storage
from meterlake.sources.deliveries import DEFAULT_YEAR
from meterlake.sources.lake import Lake, Month, in_file_months
from meterlake.sources.loads import get_month_fingerprints
from meterlake.sources.schemas import union_all
from meterlake.sources.tables import Table

log = logging.getLogger(__name__)

_MONTH_VENDOR_KEY = ("month", "vendor_id")


def recall_files(
    lake: Lake,
    paths: Sequence[str],
    year: int = DEFAULT_YEAR,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Delete the rows loaded from ``paths``, then restate and return the mart for ``year``.

    Each path is a part file path or a stored ``source_file`` value. Only affected months are
    rewritten, so a recall is idempotent and safe to retry. Landing files are not modified: remove
    them separately, or reloading their month will restore the rows.

    Pass ``counts`` to avoid a scan if current per-file row counts for both layers are available.
    """
    source_paths = {*paths, *(storage.as_uri(lake.spark, path) for path in paths)}
    normalized_source = F.replace("source_file", F.lit(":///"), F.lit(":/"))
    is_recalled = normalized_source.isin(
        [path.replace(":///", ":/") for path in source_paths]
    )
    layer_tables = _get_layer_tables(lake)
    for table in layer_tables.values():
        table.recover()
    affected_partitions = (
        (_count_rows_by_file(lake) if counts is None else counts)
        .withColumn("removed", F.when(is_recalled, F.col("rows")))
        .groupBy("layer", F.concat_ws("/", *lake.bronze.partition_by))
        .agg(F.sum("removed").alias("removed"), F.sum("rows"))
        .filter("removed > 0")
        .collect()
    )
    for layer, table in layer_tables.items():
        _remove_rows(
            table,
            is_recalled,
            [row for row in affected_partitions if row.layer == layer],
        )
    return extend_published_mart(lake, year)


def recall_worst_vendor_month(lake: Lake) -> DataFrame:
    """Recall the files for the month and vendor with the highest share of invalid rows.

    Each part file must contain a single vendor. Returns, per month and vendor, a ``recalled`` flag,
    the original row count, the remaining bronze and silver row counts, and the total number of
    trips left in the whole mart.
    """
    fingerprints = _fingerprint_partitions(lake)
    rows_loaded = _sum_layer_rows("bronze").over(Window.partitionBy("source_file"))
    counts_before = storage.checkpoint_dataframe(
        _count_rows_by_file(lake, as_id("VendorID", "vendor_id")).withColumn(
            "rows_loaded", rows_loaded
        )
    )
    file_counts = counts_before.filter("layer = 'silver'").dropna(
        subset=["source_file", "rows_loaded"]
    )
    invalid_share = F.sum("invalid_rows") / F.sum("rows_loaded")
    worst_group = (
        file_counts.groupBy(*_MONTH_VENDOR_KEY)
        .agg(invalid_share.alias("share"), F.collect_list("source_file").alias("paths"))
        .orderBy(F.desc("share"), "month", F.asc_nulls_last("vendor_id"))
        .first()
    )
    paths = worst_group.paths if worst_group else []
    mart = recall_files(lake, paths, counts=counts_before)
    mart_trips = mart.agg(F.zeroifnull(F.sum("total_trips"))).first()[0]

    # Recount only the months whose files changed and reuse the earlier counts for the rest.
    is_rewritten = in_file_months(
        {month for _, month, _ in fingerprints ^ _fingerprint_partitions(lake)}
    )
    counts_after = (
        union_all(
            [
                counts_before.filter(~is_rewritten),
                _count_rows_by_file(lake).filter(is_rewritten),
            ]
        )
        .groupBy("source_file")
        .agg(
            _sum_layer_rows("bronze").alias("bronze_rows"),
            _sum_layer_rows("silver").alias("silver_rows"),
        )
    )
    count_columns = ("rows_loaded", "bronze_rows", "silver_rows")
    return (
        file_counts.join(counts_after, "source_file", "left")
        .groupBy(*_MONTH_VENDOR_KEY)
        .agg(
            F.bool_or(F.col("source_file").isin(paths)).alias("recalled"),
            *(F.zeroifnull(F.sum(name)).alias(name) for name in count_columns),
            F.lit(mart_trips).cast("long").alias("mart_trips"),
        )
    )


def _get_layer_tables(lake: Lake) -> dict[str, Table]:
    return {
        "bronze": replace(lake.bronze.current(), hidden=()),
        "silver": lake.silver.current(),
    }


def _fingerprint_partitions(lake: Lake) -> set[tuple[str, Month, tuple[int, ...]]]:
    """Return a (layer, month, file fingerprint) tuple for each bronze and silver partition."""
    return {
        (layer, month, tuple(fingerprint.values()))
        for layer, table in _get_layer_tables(lake).items()
        for month, fingerprint in get_month_fingerprints(table).items()
    }


def _remove_rows(
    table: Table, delete_condition: Column, affected_partitions: Sequence[Row]
) -> None:
    """Delete matching rows from partitions given as (layer, name, rows to remove, total rows)."""
    df = table.read()
    partition_name = F.concat_ws("/", *table.partition_by)
    if to_rewrite := [
        name
        for _, name, removed_rows, total_rows in affected_partitions
        if removed_rows < total_rows
    ]:
        table.replace_partitions(
            df.filter(partition_name.isin(to_rewrite) & ~delete_condition)
        )
    for _, name, removed_rows, total_rows in affected_partitions:
        if removed_rows == total_rows:
            table.empty_partition(**dict(zip(table.partition_by, name.split("/"))))
        log.info(
            "Recalled %d of the %d rows of %s in %s",
            removed_rows,
            total_rows,
            name,
            table.path,
        )


def _count_rows_by_file(lake: Lake, *silver_keys: Column) -> DataFrame:
    """Count ``rows`` per ``layer``, partition and part file, plus ``invalid_rows`` for silver."""
    bronze, silver = _get_layer_tables(lake).values()
    bronze_grouped = bronze.read().groupBy(*bronze.partition_by, "source_file")
    silver_grouped = silver.read().groupBy(
        *silver.partition_by, "source_file", *silver_keys
    )
    row_count = F.count("*").alias("rows")
    invalid_count = F.count_if(~F.col("is_valid_trip")).alias("invalid_rows")
    return union_all(
        [
            bronze_grouped.agg(row_count).withColumn("layer", F.lit("bronze")),
            silver_grouped.agg(row_count, invalid_count).withColumn(
                "layer", F.lit("silver")
            ),
        ]
    )


def _sum_layer_rows(layer: str) -> Column:
    """Sum one layer's row counts from :func:`_count_rows_by_file`; null if it has no rows."""
    return F.sum(F.when(F.col("layer") == layer, F.col("rows")))
