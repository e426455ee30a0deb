"""Cached load timestamps and row counts for a table's file month partitions.

The cache only avoids scanning the lineage columns. An entry is valid while its partition's
fingerprint is unchanged, so a job can safely rewrite a partition without updating the cache.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from meterlake.sources import storage
from meterlake.sources.lake import FILE_MONTH_COLUMNS, Month
from meterlake.sources.tables import Table

MonthFingerprints = Mapping[Month, dict[str, int]]


class LoadStats(NamedTuple):
    """The latest ``ingestion_timestamp`` and row count of a file month partition."""

    latest_micros: int
    rows: int


EMPTY_LOAD_STATS = LoadStats(0, 0)


def get_month_fingerprints(table: Table) -> MonthFingerprints:
    """Return the fingerprint of each file month's partition directory."""
    partition_dirs = table.partitions(len(FILE_MONTH_COLUMNS))
    return {
        month: storage.fingerprint(table.spark, path)
        for month, path in partition_dirs.items()
    }


def read_load_stats(
    table: Table, fingerprints: MonthFingerprints
) -> dict[Month, LoadStats]:
    """Return the cached stats for months whose stored fingerprint matches ``fingerprints``."""
    spark = table.spark
    path = _get_load_stats_path(table)
    entries = (
        storage.read_json_record(spark, path)["months"]
        if storage.exists(spark, path)
        else []
    )
    return {
        tuple(month): LoadStats(*stats)
        for month, fingerprint, stats in entries
        if fingerprints.get(tuple(month)) == fingerprint
    }


def record_load_stats(
    table: Table,
    new_stats: Mapping[Month, LoadStats],
    fingerprints: MonthFingerprints | None = None,
) -> dict[Month, LoadStats]:
    """Upsert ``new_stats`` into the cache and return all valid entries.

    Months without a partition directory are skipped. ``fingerprints`` identifies the files that
    the stats describe and defaults to the table's current fingerprints.
    """
    fingerprints = (
        get_month_fingerprints(table) if fingerprints is None else fingerprints
    )
    stats_by_month = read_load_stats(table, fingerprints)
    for month in new_stats.keys() & fingerprints.keys():
        # An empty partition has no lineage, so use its file modification time as the load time.
        empty_stats = LoadStats(1000 * fingerprints[month]["modified_millis"], 0)
        stats_by_month[month] = (
            new_stats[month] if new_stats[month].rows else empty_stats
        )
    entries = [
        (month, fingerprints[month], stats) for month, stats in stats_by_month.items()
    ]
    storage.write_record(table.spark, _get_load_stats_path(table), {"months": entries})
    return stats_by_month


def _get_load_stats_path(table: Table) -> str:
    return f"{table.path}/_loads.json"
