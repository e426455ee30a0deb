"""Table definitions and directory layout of the data lake."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from meterlake.sources import storage
from meterlake.sources.deliveries import LandingFile
from meterlake.sources.tables import DEFAULT_FORMAT, Table, VersionedTable

FILE_MONTH_COLUMNS = ("year", "month")
Month = tuple[str, str]

# Number of previous mart versions to retain. Marts are small, so keeping a year of runs is cheap.
MART_HISTORY_VERSIONS = 12


def in_file_months(months: Iterable[Month]) -> Column:
    """Build a partition-pruning predicate that matches rows whose file month is in ``months``."""
    return F.concat_ws("-", *FILE_MONTH_COLUMNS).isin(
        ["-".join(month) for month in months]
    )


class LakeMismatchError(ValueError):
    """Raised when a load would overwrite trips from another service or year."""


@dataclass(frozen=True)
class Lake:
    """The tables for one service, stored in one file ``format`` at any Spark-writable location."""

    spark: SparkSession
    root: str
    format: str = DEFAULT_FORMAT

    @classmethod
    def scratch(cls, spark: SparkSession, table_format: str = DEFAULT_FORMAT) -> Lake:
        """Create an empty lake in shared storage that is deleted when the application exits."""
        return cls(spark, storage.create_scratch_dir(spark), table_format)

    def admit(self, landing_files: Iterable[LandingFile]) -> None:
        """Raise unless ``landing_files`` match the lake's service, which is set by the first load.

        Tables are overwritten by month, so loading another service would erase existing data.
        """
        record_path = self.service_record
        services = {file.service for file in landing_files}
        if is_recorded := storage.exists(self.spark, record_path):
            services.add(storage.read_json_record(self.spark, record_path)["service"])
        elif self.silver.exists():
            services.update(self.silver.read().select("service_type").first() or ())
        if len(services) > 1:
            raise LakeMismatchError(
                f"{self.root} cannot hold {' and '.join(sorted(services))} together"
            )
        if services and not is_recorded:
            storage.write_record(self.spark, record_path, {"service": services.pop()})

    @property
    def service_record(self) -> str:
        """The path of the metadata file where :meth:`admit` records the lake's service."""
        return f"{self.root}/_service.json"

    @property
    def bronze(self) -> VersionedTable:
        """Raw trips, with one partition per source file so that loads are idempotent."""
        return self._versioned(
            "bronze/trips", (*FILE_MONTH_COLUMNS, "delivery"), hidden=("delivery",)
        )

    @property
    def silver(self) -> VersionedTable:
        """Trips with standardized column names, derived columns and a validity flag."""
        return self.silver_table("trips")

    def silver_table(
        self, name: str, partition_by: tuple[str, ...] = FILE_MONTH_COLUMNS
    ) -> VersionedTable:
        """Return a silver-layer table, such as the quarantine table or a deduplicated copy."""
        return self._versioned(f"silver/{name}", partition_by)

    @property
    def daily_revenue(self) -> VersionedTable:
        """The daily mart for all pickup dates, including dates caused by clock errors."""
        return self.mart("daily_revenue_all_years")

    @property
    def published_mart(self) -> VersionedTable:
        """The daily mart for the reporting year, read by the dashboard and the export."""
        return self.mart("daily_revenue")

    @property
    def mart_ledger(self) -> VersionedTable:
        """Exact daily totals per file month, used to update the published mart incrementally."""
        return self.mart("daily_totals_by_month")

    @property
    def incremental_mart(self) -> VersionedTable:
        """The daily mart for all pickup dates, updated incrementally for each file."""
        return self.mart("daily_revenue_incremental")

    @property
    def trip_facts(self) -> VersionedTable:
        """The star schema's fact table. It has as many rows as silver, so no history is retained."""
        return self._versioned("gold/trip_facts", FILE_MONTH_COLUMNS)

    def mart(self, name: str) -> VersionedTable:
        """Return a gold-layer table with version history."""
        return self._versioned(f"gold/{name}", history=MART_HISTORY_VERSIONS)

    def streamed_rows(
        self, name: str, partition_by: tuple[str, ...] = FILE_MONTH_COLUMNS
    ) -> Table:
        """Return the sink table that the stream ``name`` appends to."""
        path = f"{self.root}/streams/{name}/rows"
        return Table(self.spark, path, partition_by, format=self.format)

    def streamed_figures(self, name: str) -> VersionedTable:
        """Return the aggregate table maintained by the stream ``name``."""
        return self._versioned(f"streams/{name}/figures", history=1)

    def stream_checkpoint(self, name: str) -> str:
        """Return the checkpoint location of the stream ``name``."""
        return f"{self.root}/streams/{name}/checkpoint"

    def run_folder(self, run_id: str) -> str:
        """Return the directory that tracks the progress of one run of the monthly job."""
        return f"{self.root}/runs/{run_id}"

    def _versioned(
        self, name: str, partition_by: tuple[str, ...] = (), **options: Any
    ) -> VersionedTable:
        path = f"{self.root}/{name}"
        return VersionedTable(
            self.spark, path, partition_by, format=self.format, **options
        )
