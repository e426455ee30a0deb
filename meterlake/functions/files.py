"""Expressions over the ``file_path`` and ``file_schema`` columns of a landing file listing.

Path and column name comparisons are sensitive to case, whitespace and Unicode normalization form.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches a full monthly file name. Capture groups: service, year (2000 or later) and month.
MONTHLY_FILE_PATTERN = r"\A([a-z]+)_tripdata_([2-9][0-9]{3})-(0[1-9]|1[0-2])\.parquet\z"


def file_name() -> Column:
    """Return the part of the path after the last slash, or the whole path if it has no slash."""
    return F.expr("substring_index(file_path, '/', -1)")


def folder() -> Column:
    """Return the parent folder with its trailing slash, or an empty string if there is none."""
    return F.left("file_path", F.length("file_path") - F.length(file_name()))


def matches_file_prefix(prefix: str) -> Column:
    """Check if the file name matches the glob ``<prefix>*.parquet``."""
    return file_name().startswith(prefix) & F.col("file_path").endswith(".parquet")


def is_selected(service: str, year: int) -> Column:
    """Check if the file is selected for ingestion for the given service and year."""
    return matches_file_prefix(f"{service}_tripdata_{year:04d}-")


def is_monthly() -> Column:
    """Check if the file name is exactly ``SERVICE_tripdata_YYYY-MM.parquet`` with a valid month."""
    return file_name().rlike(MONTHLY_FILE_PATTERN)


def monthly_service() -> Column:
    """Extract the service from a monthly file name."""
    return F.substring_index(file_name(), "_", 1)


def monthly_period() -> Column:
    """Extract the 'YYYY-MM' period from a monthly file name."""
    return F.substring("file_path", -len("YYYY-MM.parquet"), len("YYYY-MM"))


def schema_entries() -> Column:
    """Return the file's schema fields in order, excluding those with a null name or type."""
    has_name_and_type = "entry.name IS NOT NULL AND entry.dtype IS NOT NULL"
    return F.expr(f"filter(file_schema, entry -> {has_name_and_type})")


def lowercase_column_names(entries_col: str) -> Column:
    """Return the lowercased names in a :func:`schema_entries` column, as matched by bronze."""
    return F.expr(f"transform({entries_col}, entry -> lower(entry.name))")


def types_by_name(entries_col: str) -> Column:
    """Map names to types for a :func:`schema_entries` column, keeping the first entry per name."""
    names = f"{entries_col}.name"
    deduped_entries = f"filter({entries_col}, (entry, at) -> array_position({names}, entry.name) = at + 1)"
    has_unique_names = f"size(array_distinct({names})) = size({names})"
    return F.expr(
        f"map_from_entries(IF({has_unique_names}, {entries_col}, {deduped_entries}))"
    )
