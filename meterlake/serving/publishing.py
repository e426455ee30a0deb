"""Publish the silver table under a stable name and location for external consumers.

The lake's silver table alternates between two directories so that rebuilds are atomic.
Path-based readers cannot follow that switch, so they read this copy instead.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.layers.silver import read_delivery_trips
from meterlake.sources import storage
from meterlake.sources.catalog import register
from meterlake.sources.deliveries import find_landing_files, require_landing_files
from meterlake.sources.lake import FILE_MONTH_COLUMNS
from meterlake.sources.schemas import union_all
from meterlake.sources.tables import DEFAULT_FORMAT, Table

log = logging.getLogger(__name__)


def publish_silver(
    silver_df: DataFrame,
    table_name: str,
    location: str,
    table_format: str = DEFAULT_FORMAT,
) -> None:
    """Overwrite the catalog table ``table_name``, stored at ``location``, with ``silver_df``.

    Each partition keeps its old files until all new ones are written, so a failed run leaves the
    previous data readable. Raises ``FileExistsError`` if ``location`` contains unrelated files.
    """
    spark = silver_df.sparkSession
    table = Table(spark, location, FILE_MONTH_COLUMNS, format=table_format)
    if not table.exists() and storage.glob_paths(spark, f"{location}/[!._]*"):
        raise FileExistsError(f"{location} holds files that are no published silver")
    months = {
        tuple(row) for row in silver_df.select(*FILE_MONTH_COLUMNS).distinct().collect()
    }
    table.replace_partitions(silver_df)
    # Truncate stale partitions. Even an empty table needs one file for schema inference.
    for month in (
        table.partitions(len(FILE_MONTH_COLUMNS)).keys() or {("", "")}
    ) - months:
        table.empty_partition(**dict(zip(FILE_MONTH_COLUMNS, month)))
    register(table, table_name)
    log.info(
        "Published %d months of silver as %s at %s", len(months), table_name, location
    )


def silver_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish silver without the latest file, then with it, then with reissues replacing originals.

    After each run, a new session computes monthly metrics, reading both by table name and by path.
    """
    files = require_landing_files(spark, data_dir)
    reissues = {
        file.month: file for file in find_landing_files(spark, data_dir, kind="reissue")
    }
    batches = [
        files[:-1] or files,
        files,
        [reissues.get(file.month, file) for file in files],
    ]
    table_name = f"{spark.catalog.currentDatabase()}.silver_trips_{uuid.uuid4().hex}"
    location = storage.create_scratch_dir(spark)
    run_metrics = []
    try:
        for run, batch in enumerate(batches, start=1):
            publish_silver(read_delivery_trips(spark, batch), table_name, location)
            new_session = spark.newSession()
            dfs = {
                "name": new_session.table(table_name),
                "location": new_session.read.parquet(location),
            }
            metrics_df = union_all(
                _measure_months(df, run, reader) for reader, df in dfs.items()
            )
            run_metrics.append(spark.createDataFrame(metrics_df.toArrow()))
    finally:
        spark.sql("DROP TABLE IF EXISTS IDENTIFIER(:name)", {"name": table_name})
    return union_all(run_metrics)


def _measure_months(silver_df: DataFrame, run: int, reader: str) -> DataFrame:
    # Path-based reads infer partition values such as '01' as integers, so restore the zero padding.
    month = F.lpad(F.col("month").cast("string"), 2, "0").alias("month")
    return silver_df.groupBy(
        F.lit(run).alias("run"), F.lit(reader).alias("reader"), month
    ).agg(
        F.count("*").alias("row_count"),
        F.count_if("is_valid_trip").alias("valid_rows"),
        F.zeroifnull(F.sum("total_amount")).alias("amount"),
    )
