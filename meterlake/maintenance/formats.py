"""Migrate a lake's layers to another file format without changing the data."""

from __future__ import annotations

import logging
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from meterlake.layers.bronze import read_receipts, write_receipt
from meterlake.plans.increments import extend_layers
from meterlake.sources.deliveries import require_landing_files
from meterlake.sources.lake import Lake, LakeMismatchError
from meterlake.sources.loads import (
    get_month_fingerprints,
    record_load_stats,
    read_load_stats,
)
from meterlake.sources.schemas import quoted, union_all
from meterlake.sources.storage import as_uri, exists, read_json_record, write_record
from meterlake.sources.tables import VersionedTable

log = logging.getLogger(__name__)


class ConversionMismatchError(RuntimeError):
    """Raised when a converted table does not exactly match its source."""


def migrate_lake(source: Lake, target: Lake) -> None:
    """Copy bronze, silver and the published mart to ``target`` in its format and verify each copy.

    Landing files are not read and ``source`` is not modified. Load receipts, metadata records and
    the mart ledger are also copied, so incremental loads can resume in ``target``.
    Each table and each copy is scanned once, and neither copying nor verification needs a shuffle.
    """
    if as_uri(source.spark, source.root) == as_uri(target.spark, target.root):
        raise LakeMismatchError(
            "A lake is migrated to a new root, so that the old one stays readable"
        )
    for source_table, target_table in zip(
        _get_layer_tables(source), _get_layer_tables(target)
    ):
        _convert_table(source_table, target_table)
    if source.mart_ledger.exists():
        _convert_table(source.mart_ledger, target.mart_ledger)
    for name, receipt in read_receipts(source).items():
        write_receipt(target, name, receipt)
    if exists(source.spark, source.service_record):
        service_record = read_json_record(source.spark, source.service_record)
        write_record(target.spark, target.service_record, service_record)


def measure_layers(lake: Lake) -> DataFrame:
    """Return the row count, total amount and latest pickup per layer and month.

    Bronze and silver are grouped by file month, and the mart by pickup month.
    """
    layer_dfs = {
        "bronze": lake.bronze.read().select(
            "month", "total_amount", "tpep_pickup_datetime"
        ),
        "silver": lake.silver.read().select("month", "total_amount", "pickup_datetime"),
        "mart": lake.published_mart.read().selectExpr(
            "lpad(month(pickup_date), 2, '0')",
            "total_revenue",
            "pickup_date::TIMESTAMP_NTZ",
        ),
    }
    return union_all(
        df.toDF("month", "amount", "pickup")
        .groupBy(F.lit(layer).alias("layer"), "month")
        .agg(
            F.count("*").alias("row_count"),
            F.zeroifnull(F.sum("amount")).alias("amount"),
            F.max("pickup").alias("last_pickup"),
        )
        for layer, df in layer_dfs.items()
    )


def lake_format_migration(
    spark: SparkSession,
    data_dir: str,
    source_format: str = "parquet",
    target_format: str = "orc",
) -> DataFrame:
    """Build a lake without the latest file, migrate it, load that file and return layer stats."""
    landing_files = require_landing_files(spark, data_dir)
    source = Lake.scratch(spark, source_format)
    target = Lake.scratch(spark, target_format)
    extend_layers(source, landing_files[:-1] or landing_files)
    migrate_lake(source, target)
    extend_layers(target, landing_files)
    return measure_layers(target)


def _get_layer_tables(lake: Lake) -> list[VersionedTable]:
    return [replace(lake.bronze, hidden=()), lake.silver, lake.published_mart]


def _convert_table(source: VersionedTable, target: VersionedTable) -> None:
    """Copy a table and verify the stored copy against a checksum computed during the write."""
    current_table = source.current()
    load_stats = (
        read_load_stats(current_table, get_month_fingerprints(current_table))
        if current_table.partition_by
        else {}
    )
    df = current_table.read()
    observation = Observation()
    target.overwrite(df.observe(observation, *_checksum_aggregates(df)))
    if _compute_checksum(target.read()) != (df.dtypes, observation.get):
        raise ConversionMismatchError(f"{target.path} differs from {source.path}")
    if load_stats:
        record_load_stats(target.current(), load_stats)
    log.info("Converted %s to %s", source.path, target.format)


def _compute_checksum(df: DataFrame) -> tuple:
    """Return the column types, row count and sum of row hashes, all independent of row order."""
    return df.dtypes, df.agg(*_checksum_aggregates(df)).first().asDict()


def _checksum_aggregates(df: DataFrame) -> list[Column]:
    columns = [F.col(quoted(name)) for name in df.columns]
    row_hash = F.xxhash64(*columns, *map(F.isnull, columns)).cast("decimal(20, 0)")
    return [F.count("*").alias("rows"), F.sum(row_hash).alias("hashes")]
