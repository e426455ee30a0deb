"""HyperLogLog sketches for approximate distinct counts, which can be stored and merged later."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A sketch has 2 ** 14 registers: at most 16 kB, for a standard error of 0.8%.
REGISTER_BITS = 14


def fingerprint(*columns: str) -> Column:
    """Return a 64-bit hash of ``columns`` of any type, or null if any of them is null.

    Project this before aggregating, because sketch arguments are evaluated without codegen.
    """
    all_non_null = " AND ".join(f"{column} IS NOT NULL" for column in columns)
    return F.expr(f"IF({all_non_null}, xxhash64({', '.join(columns)}), NULL)")


def distinct_sketch(fingerprint_col: str) -> Column:
    """Aggregate a column of :func:`fingerprint` values into a sketch."""
    return F.expr(f"hll_sketch_agg({fingerprint_col}, {REGISTER_BITS})")


def distinct_estimate(sketch_col: str) -> Column:
    """Merge a column of sketches and estimate the distinct count of their union."""
    return F.hll_sketch_estimate(F.hll_union_agg(sketch_col))
