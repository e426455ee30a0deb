"""Wall-clock arithmetic on trip timestamps.

Meters record local time without a time zone. These helpers never convert it to an instant, so
results are independent of the session time zone and the DST gap is treated as a normal hour.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Late-arriving data lags by weeks. An offset from the file month above this implies a clock error.
MAX_FILE_MONTH_OFFSET_DAYS = 120

# SQL for the 15th of the month in the source file name; null if the name has no month.
MID_FILE_MONTH = "try_cast(concat(year, '-', month, '-15') AS DATE)"


def _epoch_seconds_sql(ts_col: str) -> str:
    # unix_timestamp truncates toward the epoch, so fractional pre-1970 times come out 1s too high.
    rounded_up = f"{ts_col} < TIMESTAMP_NTZ '1970-01-01' AND extract(SECOND FROM {ts_col}) % 1 > 0"
    return f"(unix_timestamp({ts_col}) - IF({rounded_up}, 1, 0))"


def epoch_seconds(ts_col: str) -> Column:
    """Convert ``ts_col`` to whole wall-clock seconds since 1970-01-01."""
    return F.expr(_epoch_seconds_sql(ts_col))


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert ``seconds`` since 1970-01-01 to a wall-clock timestamp."""
    return F.expr("TIMESTAMP_NTZ '1970-01-01'") + seconds * F.expr("INTERVAL 1 SECOND")


def trip_seconds() -> Column:
    """Return dropoff minus pickup, both floored to seconds. Negative if dropoff is earlier."""
    return F.expr(
        f"{_epoch_seconds_sql('dropoff_datetime')} - {_epoch_seconds_sql('pickup_datetime')}"
    )


def trip_minutes() -> Column:
    """Return the trip duration in minutes, rounded to two decimal places."""
    # Multiples of 1/60 never produce a rounding tie, so rint is exact and avoids a per-row decimal.
    return F.rint(trip_seconds() * 100 / 60) / 100


def picked_up_in(year: int) -> Column:
    """Check if the pickup date is in ``year``, using a range that allows Parquet data skipping."""
    return F.expr(
        f"pickup_date >= DATE '{year:04d}' AND pickup_date < DATE '{year + 1:04d}'"
    )


def file_month_start() -> Column:
    """Return the first day of the month in the source file name, or null if it has no month."""
    return F.expr("try_cast(concat(year, '-', month, '-01') AS DATE)")


def is_near_file_month(
    ts_col: str, max_days: int = MAX_FILE_MONTH_OFFSET_DAYS
) -> Column:
    """Check if ``ts_col`` is within ``max_days`` of the middle of the file month."""
    return F.expr(
        f"abs(datediff(CAST({ts_col} AS DATE), {MID_FILE_MONTH})) <= {max_days}"
    )


def month_label(date_col: str) -> Column:
    """Format ``date_col`` as 'YYYY-MM'."""
    return F.expr(f"substring_index(CAST({date_col} AS STRING), '-', 2)")


def start_of_hour(ts_col: str) -> Column:
    """Truncate ``ts_col`` to the hour without ``date_trunc``, which uses the session time zone."""
    midnight = f"CAST(CAST({ts_col} AS DATE) AS TIMESTAMP_NTZ)"
    return F.expr(f"{midnight} + make_dt_interval(0, hour({ts_col}))")


def explode_periods(date_col: str, grains: Sequence[str]) -> Column:
    """Explode a date into one ``(grain, period_start)`` row per grain. Weeks start on Monday."""
    starts = {
        grain: date_col if grain == "day" else f"trunc({date_col}, '{grain}')"
        for grain in grains
    }
    periods = (
        f"struct('{grain}' AS grain, {starts[grain]} AS period_start)"
        for grain in grains
    )
    return F.expr(f"inline(array({', '.join(periods)}))")
