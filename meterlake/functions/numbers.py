"""Helpers for numeric columns, all of which bronze widens to double."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(column: str) -> Column:
    """Check if ``column`` is neither NaN nor infinite. Returns null for null input."""
    # Spark orders NaN above infinity, so one comparison rules out both.
    return F.expr(f"abs({column}) < double('inf')")


def finite_or_null(column: str) -> Column:
    """Replace NaN and infinite values with null so that aggregates skip them."""
    return F.when(is_finite(column), F.expr(column))


def clamp(column: Column, lower: float, upper: float) -> Column:
    """Clamp ``column`` to ``[lower, upper]``. Null maps to ``lower`` and NaN to ``upper``."""
    return F.least(F.greatest(column, F.lit(lower)), F.lit(upper))


def as_id(column: str, name: str | None = None) -> Column:
    """Cast an ID column that was widened to double back to ``bigint``."""
    return F.expr(f"try_cast({column} AS BIGINT) AS {name or column}")
