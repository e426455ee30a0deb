"""Expose lake tables as temporary views for SQL users and tools."""

from __future__ import annotations

from pyspark.sql import DataFrame

from meterlake.layers.gold import PUBLISHED_TABLE, STAGING_VIEW
from meterlake.sources.lake import Lake


def register_views(lake: Lake) -> list[str]:
    """Register a temporary view for each existing layer and return the view names.

    Each view is pinned to the table's current version, so a query never mixes versions.
    """
    tables = {
        "bronze_trips": lake.bronze,
        STAGING_VIEW: lake.silver,
        PUBLISHED_TABLE: lake.published_mart,
        f"{PUBLISHED_TABLE}_all_years": lake.daily_revenue,
    }
    view_names = [name for name, table in tables.items() if table.exists()]
    for name in view_names:
        tables[name].read().createOrReplaceTempView(name)
    return view_names


def run_sql(lake: Lake, statement: str) -> DataFrame:
    """Run a Spark SQL statement against the views from :func:`register_views`, then drop them."""
    view_names = register_views(lake)
    try:
        return lake.spark.sql(statement)
    finally:
        for name in view_names:
            lake.spark.catalog.dropTempView(name)
