"""Landing file listings: one row per file with its size and, if readable, its schema.

A listing has the columns ``file_path``, ``size_bytes``, ``modified_at`` and ``file_schema``, an
array of ``(name, dtype)`` structs in the file's column order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_file_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored ``landing_files`` listing, in which ``file_path`` is a unique key."""
    schema = (
        "file_path STRING, size_bytes BIGINT, modified_at TIMESTAMP_NTZ, "
        "file_schema ARRAY<STRUCT<name: STRING, dtype: STRING>>"
    )
    return spark.read.schema(schema).parquet(f"{data_dir}/landing_files.parquet")
