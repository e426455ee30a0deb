"""Staging tables in the cluster's shared scratch directory.

Multi-step jobs materialize intermediate results that are read more than once. This truncates the
lineage, so losing an executor recomputes at most one step, and gives the planner accurate sizes for
choosing join strategies. Staging writes always enable AQE skew join handling, regardless of the
session configuration.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from meterlake.session import temporary_settings
from meterlake.sources.storage import create_scratch_dir, temporary_folder

Store = Callable[[DataFrame], DataFrame]

_STEP_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Without this, Spark skips skew join optimization when it would add a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Shuffle files are no longer needed once the table is written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def stored(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` to a table kept for the application's lifetime and read it back."""
    return _written(rows, create_scratch_dir(rows.sparkSession))


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Store]:
    """Yield a function like :func:`stored` whose tables are deleted when the context exits."""
    with temporary_folder(spark) as folder:
        yield lambda rows: _written(rows, folder)


@contextmanager
def cached_on_disk(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` to executor disk until the context exits.

    Arrays are cached in their in-memory format, which is much cheaper than encoding them as
    Parquet. Lineage is preserved, so partitions on a lost executor are recomputed.
    """
    rows.persist(StorageLevel.DISK_ONLY)
    try:
        yield rows
    finally:
        rows.unpersist(blocking=True)


def _written(rows: DataFrame, folder: str) -> DataFrame:
    spark = rows.sparkSession
    path = f"{folder}/{uuid.uuid4().hex}"
    with temporary_settings(spark, _STEP_SETTINGS):
        rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
