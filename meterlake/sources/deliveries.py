"""Discover and read the monthly trip files in a landing directory."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from meterlake.session import run_concurrently
from meterlake.sources import storage

# Default job parameters.
DEFAULT_SERVICE = "yellow"
DEFAULT_YEAR = 2023
DEFAULT_MONTHS = (1, 2, 3)

# Files of this size or smaller come from failed transfers and contain no trips.
EMPTY_FILE_MAX_BYTES = 1000

# Catalogs do not allow dashes in table names, so exported tables format the month as 2023_01.
_FILE_PERIOD_PATTERN = re.compile(r"_([0-9]{4})[-_]([0-9]{2})\.parquet")


@dataclass(frozen=True)
class LandingFile:
    """Raw data for one service and month: a Parquet file or a directory of same-schema part files.

    ``year`` and ``month`` are zero-padded strings parsed from the file name, or empty if absent.
    They identify a row's source file, not the date of the trip.
    """

    path: str
    name: str
    service: str
    year: str
    month: str

    @classmethod
    def at(cls, path: str) -> LandingFile:
        """The delivery at a path such as ``landing/yellow_tripdata_2023-01.parquet``."""
        name = path.rstrip("/").rpartition("/")[2]
        period_match = _FILE_PERIOD_PATTERN.search(name)
        year, month = period_match.groups() if period_match else ("", "")
        return cls(path, name, name.partition("_")[0], year, month)

    @property
    def table_name(self) -> str:
        """The file name without its extension."""
        return self.name.removesuffix(".parquet")


def build_monthly_file_name(service: str, year: int, month: int) -> str:
    """Return the name of the published trip file for a service and month."""
    return f"{service}_tripdata_{year:04d}-{month:02d}.parquet"


def get_reporting_period(
    year: int = DEFAULT_YEAR, months: Sequence[int] = DEFAULT_MONTHS
) -> tuple[date, date]:
    """Return the start (inclusive) and end (exclusive) of the date range spanning ``months``."""
    year_offset, month_offset = divmod(max(months), 12)
    return date(year, min(months), 1), date(year + year_offset, month_offset + 1, 1)


def find_landing_files(
    spark: SparkSession,
    landing_dir: str,
    service: str = DEFAULT_SERVICE,
    year: int = DEFAULT_YEAR,
    kind: str = "tripdata",
) -> list[LandingFile]:
    """Return the landing files matching ``<service>_<kind>_<year>-*.parquet``, sorted by month.

    ``kind`` is 'tripdata' for original files and 'reissue' for their replacements. Both ``kind``
    and ``service`` accept glob patterns.
    """
    paths = storage.glob_paths(
        spark, f"{landing_dir}/{service}_{kind}_{year:04d}{{-,_}}*.parquet"
    )
    return sorted(
        map(LandingFile.at, paths), key=lambda file: (not file.month, file.month)
    )


def require_landing_files(
    spark: SparkSession,
    landing_dir: str,
    service: str = DEFAULT_SERVICE,
    year: int = DEFAULT_YEAR,
    kind: str = "tripdata",
) -> list[LandingFile]:
    """Like :func:`find_landing_files`, but raise ``FileNotFoundError`` if no files match."""
    landing_files = find_landing_files(spark, landing_dir, service, year, kind)
    if not landing_files:
        raise FileNotFoundError(
            f"No {service}_{kind}_{year}-*.parquet files in {landing_dir}"
        )
    return landing_files


def read_landing_files(
    spark: SparkSession, landing_files: Sequence[LandingFile]
) -> dict[LandingFile, DataFrame]:
    """Read each landing file into a separate DataFrame with its own schema.

    A single scan cannot cover all files because Spark will not read a bigint column as a double.
    Separate scans preserve vectorized reads, column pruning and filter pushdown.
    """
    dfs = run_concurrently(
        spark, lambda file: spark.read.parquet(file.path), landing_files
    )
    return dict(zip(landing_files, dfs))
