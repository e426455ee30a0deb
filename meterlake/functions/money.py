"""Exact sums and means of monetary amounts stored as doubles.

Floating-point addition is order-dependent, so a mean ending in half a cent could round differently
between runs. Casting each row to a decimal fixes this but is several times slower. Instead, each
amount is split into whole hundredths (a ``bigint`` that sums exactly) and a remainder, which is
normally zero and holds fractional cents, NaN and infinity. Both parts can be re-aggregated, which
keeps incremental and streaming marts consistent with a full rebuild.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Larger amounts stay in the remainder, so that no single row can overflow a sum of hundredths.
MAX_SPLIT_AMOUNT = "1e12"


def exact_sum(amount_col: str) -> list[Column]:
    """Aggregate ``amount_col`` into ``<amount_col>_hundredths`` and ``<amount_col>_remainder``."""
    hundredths = f"IF(abs({amount_col}) < {MAX_SPLIT_AMOUNT}, bigint(rint({amount_col} * 100)), 0)"
    return [
        F.expr(f"sum({hundredths}) AS {amount_col}_hundredths"),
        F.expr(f"sum({amount_col} - {hundredths} / 100) AS {amount_col}_remainder"),
    ]


def unrounded_total(amount_col: str) -> Column:
    """Combine the two :func:`exact_sum` columns into an unrounded total."""
    return F.expr(f"{amount_col}_hundredths / 100 + {amount_col}_remainder")


def rounded_total(amount_col: str) -> Column:
    """Return the :func:`exact_sum` total, rounded half away from zero to two decimals."""
    return rounded_mean(amount_col, "1")


def rounded_mean(amount_col: str, count_col: str) -> Column:
    """Divide an :func:`exact_sum` by ``count_col``, rounding half away from zero to two decimals.

    Returns null if the count is zero. NaN and infinity propagate unchanged.
    """
    hundredths = f"({amount_col}_hundredths + try_cast({amount_col}_remainder * 100 AS DECIMAL(24, 7)))"
    double_fallback = f"try_divide({amount_col}_hundredths / 100 + {amount_col}_remainder, {count_col})"
    return F.expr(
        f"coalesce({_rounded_division_sql(hundredths, count_col)} / 100, {double_fallback})"
    )


def rounded_percent(count_col: str, total_col: str) -> Column:
    """Return a count as a percentage of a total, rounded half up to two decimals; null for 0/0."""
    return F.expr(f"{_rounded_division_sql(f'10000 * {count_col}', total_col)} / 100")


def whole_cents(amount_col: str) -> Column:
    """Convert ``amount_col`` to cents, rounding its decimal representation half away from zero."""
    # Only amounts close to half a cent need the slower decimal-based rounding.
    is_far_from_tie = f"abs({amount_col} * 100 - rint({amount_col} * 100)) < 0.49D"
    return F.expr(
        f"rint(IF({is_far_from_tie}, {amount_col}, round({amount_col}, 2)) * 100)"
    )


def _rounded_division_sql(dividend: str, divisor: str) -> str:
    rounding_offset = f"IF({dividend} < 0, -{divisor}, {divisor})"
    return f"((2 * {dividend} + {rounding_offset}) DIV (2 * nullif({divisor}, 0)))"
