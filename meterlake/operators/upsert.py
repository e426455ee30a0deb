"""Upsert changed rows into a table by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.sources.schemas import quoted
from meterlake.sources.tables import VersionedTable


def upsert(target: DataFrame, changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge ``changes`` into ``target``, replacing rows with matching keys and inserting the rest.

    Keys must be unique on each side and are compared with null-safe equality. ``changes`` is
    evaluated exactly once, as required for the output of a stateful stream.
    """
    join_condition = " AND ".join(
        f"old.{quoted(key)} <=> new.{quoted(key)}" for key in keys
    )
    joined = target.alias("old").join(
        changes.withColumn("_changed", F.lit(True)).alias("new"),
        F.expr(join_condition),
        "full",
    )
    names = map(quoted, changes.columns)
    return joined.selectExpr(
        *(f"IF(_changed, new.{name}, old.{name}) AS {name}" for name in names)
    )


def merge_into(
    table: VersionedTable, changes: DataFrame, keys: Sequence[str], keep: str = "true"
) -> int:
    """Upsert ``changes`` into ``table``, retaining only rows that match the ``keep`` predicate."""
    merged = upsert(table.read(), changes, keys) if table.exists() else changes
    return table.overwrite(merged.filter(keep))
