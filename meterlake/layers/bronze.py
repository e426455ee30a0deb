"""Bronze layer: all raw rows from landing, with a unified schema and lineage columns."""

from __future__ import annotations

import logging
import uuid
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from pathlib import PurePosixPath
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from meterlake.sources import storage
from meterlake.sources.deliveries import (
    LandingFile,
    find_landing_files,
    read_landing_files,
)
from meterlake.sources.lake import Lake, LakeMismatchError
from meterlake.sources.loads import LoadStats, record_load_stats
from meterlake.sources.schemas import align_schemas, union_all

log = logging.getLogger(__name__)

Fingerprint = dict[str, int]
Receipt = dict[str, Any]

LINEAGE_COLUMNS = (
    "source_file",
    "ingestion_timestamp",
    "service_type",
    "year",
    "month",
    "batch_id",
)


def to_bronze_batches(
    delivery_dfs: Mapping[LandingFile, DataFrame],
) -> dict[LandingFile, DataFrame]:
    """Align all deliveries to a common widened schema and add lineage columns.

    The inputs must be batch or streaming file scans. Each delivery gets its own batch id, and each
    row records the path of its source part file.
    """
    aligned_dfs = align_schemas(list(delivery_dfs.values()))
    return {
        delivery: _with_lineage(df, delivery)
        for delivery, df in zip(delivery_dfs, aligned_dfs)
    }


def to_bronze(spark: SparkSession, deliveries: Sequence[LandingFile]) -> DataFrame:
    """Return the bronze rows for ``deliveries`` without writing them."""
    return union_all(to_bronze_batches(read_landing_files(spark, deliveries)).values())


def load_bronze(
    lake: Lake, deliveries: Sequence[LandingFile]
) -> dict[LandingFile, int]:
    """Overwrite bronze with ``deliveries`` and return the row count of each.

    Without deliveries nothing is written, so an empty landing folder cannot wipe the table. Files
    from another service or year are rejected for the same reason. A failed load leaves the
    existing table readable.
    """
    if not deliveries:
        log.warning("No landing files match; bronze is left as it is")
        return {}
    existing_partitions = (
        lake.bronze.current().partitions(1) if lake.bronze.exists() else {}
    )
    if missing_years := {year for (year,) in existing_partitions} - {
        "",
        *(delivery.year for delivery in deliveries),
    }:
        raise LakeMismatchError(
            f"A reload would erase {', '.join(sorted(missing_years))} from {lake.root}"
        )
    return _load_deliveries(
        lake, _compute_fingerprints(lake, deliveries), lake.bronze.overwrite
    )


def append_bronze(
    lake: Lake, deliveries: Sequence[LandingFile]
) -> dict[LandingFile, int]:
    """Incrementally load new or changed ``deliveries`` and return the row count of each.

    A file is considered loaded if its receipt, written after its data, matches the current names,
    sizes and modification times of its parts. Interrupted loads, replaced files and files with new
    parts are reloaded by overwriting the same partition, so reruns do not create duplicates.
    """
    loaded_fingerprints = {
        name: receipt.get("files") for name, receipt in read_receipts(lake).items()
    }
    fingerprints = _compute_fingerprints(lake, deliveries)
    pending = {
        file: parts
        for file, parts in fingerprints.items()
        if parts != loaded_fingerprints.get(file.name)
    }
    log.info(
        "%d of %d landing files are new to bronze or changed",
        len(pending),
        len(deliveries),
    )
    return (
        _load_deliveries(lake, pending, lake.bronze.replace_partitions)
        if pending
        else {}
    )


def read_receipts(lake: Lake) -> dict[str, Receipt]:
    """Return the load receipt of each delivery in bronze, keyed by delivery name."""
    if not lake.bronze.exists():
        return {}
    paths = storage.glob_paths(lake.spark, _receipt_path(lake, "*"))
    return {
        PurePosixPath(path).stem: storage.read_json_record(lake.spark, path)
        for path in paths
    }


def write_receipt(lake: Lake, delivery_name: str, receipt: Receipt) -> None:
    """Write the receipt that marks a delivery as loaded into bronze."""
    storage.write_record(lake.spark, _receipt_path(lake, delivery_name), receipt)


def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the monthly files into a scratch lake and return the resulting bronze table."""
    lake = Lake.scratch(spark)
    load_bronze(lake, find_landing_files(spark, data_dir))
    return lake.bronze.read()


def _with_lineage(df: DataFrame, delivery: LandingFile) -> DataFrame:
    return df.withColumns(
        {
            "source_file": F.col("_metadata.file_path"),
            "ingestion_timestamp": F.current_timestamp(),
            "service_type": F.lit(delivery.service),
            "year": F.lit(delivery.year),
            "month": F.lit(delivery.month),
            "batch_id": F.lit(str(uuid.uuid4())),
        }
    )


def _compute_fingerprints(
    lake: Lake, deliveries: Sequence[LandingFile]
) -> dict[LandingFile, Fingerprint]:
    """Fingerprint each delivery. Call before reading so parts added mid-load count as changes."""
    return {
        delivery: storage.fingerprint(lake.spark, delivery.path)
        for delivery in deliveries
    }


def _load_deliveries(
    lake: Lake,
    deliveries: Mapping[LandingFile, Fingerprint],
    write: Callable[[DataFrame], object],
) -> dict[LandingFile, int]:
    """Write all deliveries in one job without a shuffle, and return the observed row counts."""
    lake.admit(deliveries)
    batches = to_bronze_batches(read_landing_files(lake.spark, list(deliveries)))
    observations = {delivery: Observation() for delivery in deliveries}
    latest_micros = F.unix_micros(F.max("ingestion_timestamp")).alias("latest_micros")
    write(
        union_all(
            df.observe(
                observations[delivery], latest_micros, F.count("*").alias("rows")
            ).withColumn("delivery", F.lit(delivery.name))
            for delivery, df in batches.items()
        )
    )
    load_stats = {
        delivery: LoadStats(**observation.get)
        for delivery, observation in observations.items()
    }
    row_counts = {delivery: stats.rows for delivery, stats in load_stats.items()}
    for delivery, row_count in row_counts.items():
        if not row_count:
            partition = {
                "year": delivery.year,
                "month": delivery.month,
                "delivery": delivery.name,
            }
            lake.bronze.current().empty_partition(**partition)
        receipt = {
            "path": delivery.path,
            "rows": row_count,
            "files": deliveries[delivery],
        }
        write_receipt(lake, delivery.name, receipt)
        log.info("Loaded %d rows from %s", row_count, delivery.name)
    _record_monthly_loads(lake, load_stats)
    log.info("Loaded %d rows in total", sum(row_counts.values()))
    return row_counts


def _record_monthly_loads(
    lake: Lake, load_stats: Mapping[LandingFile, LoadStats]
) -> None:
    """Record load stats by month, only for months that contain exactly one delivery."""
    bronze = lake.bronze.current()
    delivery_counts = Counter(
        (year, month) for year, month, _ in bronze.partitions(len(bronze.partition_by))
    )
    monthly_stats = {
        (delivery.year, delivery.month): stats for delivery, stats in load_stats.items()
    }
    record_load_stats(
        bronze,
        {
            month: stats
            for month, stats in monthly_stats.items()
            if delivery_counts[month] == 1
        },
    )


def _receipt_path(lake: Lake, delivery_name: str) -> str:
    # Receipts are stored under the table path, so an overwrite discards them along with the data.
    return f"{lake.bronze.current().path}/_receipts/{delivery_name}.json"
