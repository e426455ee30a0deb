"""Profile raw trip files: row and column counts, non-null counts, data types and sample rows."""

from __future__ import annotations

import logging
from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.session import run_concurrently
from meterlake.sources.deliveries import (
    LandingFile,
    read_landing_files,
    require_landing_files,
)
from meterlake.sources.schemas import align_schemas, quoted, union_all

log = logging.getLogger(__name__)

SAMPLE_ROWS = 5
SAMPLE_SEED = 42

DeliveryFrames = Mapping[LandingFile, DataFrame]


def measure_shapes(landed: DeliveryFrames) -> DataFrame:
    """Return the row and column counts of each file without reading any column data."""
    return union_all(
        df.select(
            F.lit(delivery.table_name).alias("table_name"),
            F.count("*").alias("row_count"),
            F.lit(len(df.columns)).alias("column_count"),
        )
        for delivery, df in landed.items()
    )


def count_filled(landed: DeliveryFrames) -> DataFrame:
    """Count the non-null values in each column of each file, omitting columns that have none.

    NaN is treated as null, since publishers that store counts as doubles use it for missing values.
    """

    def profile_file(delivery: LandingFile, df: DataFrame) -> DataFrame:
        count_exprs = (
            (
                f"count_if({column} IS NOT NULL AND NOT isnan({column})) AS {column}"
                if dtype in ("float", "double")
                else f"count({column}) AS {column}"
            )
            for column, dtype in ((quoted(name), dtype) for name, dtype in df.dtypes)
        )
        counts = df.selectExpr(*count_exprs).unpivot(
            [], None, "column_name", "non_null_count"
        )
        return counts.select(F.lit(delivery.table_name).alias("table_name"), "*")

    return union_all(profile_file(*item) for item in landed.items()).filter(
        "non_null_count > 0"
    )


def compare_types(landed: DeliveryFrames) -> DataFrame:
    """Pivot column types by file, with one ``dtype_<year>_<month>`` column per file.

    Names are case-sensitive, so a casing change produces two rows, both flagged as ``differs``.
    """
    schemas = {
        _dtype_column_name(delivery): dict(df.dtypes) for delivery, df in landed.items()
    }
    first, *others = schemas.values()
    if all(types == first for types in others):
        log.info("All %d files have the same columns with the same types", len(landed))
    entries = [
        {"file": label, "column_name": name, "dtype": dtype}
        for label, types in schemas.items()
        for name, dtype in types.items()
    ]
    spark = _get_spark_session(landed)
    return (
        spark.createDataFrame(pa.Table.from_pylist(entries))
        .groupBy("column_name")
        .pivot("file", list(schemas))
        .agg(F.first("dtype"))
        .withColumn(
            "differs", F.size(F.array_distinct(F.array(*map(quoted, schemas)))) > 1
        )
    )


def draw_sample(
    landed: DeliveryFrames, size: int = SAMPLE_ROWS, seed: int = SAMPLE_SEED
) -> DataFrame:
    """Sample ``size`` random rows from each file without replacement, numbered by ``draw``.

    Each row's position in its file is hashed, and the rows with the lowest hashes are selected.
    Unlike ``rand``, this is independent of how the scan is partitioned; unlike hashing the values,
    it samples duplicate rows independently. The hashes are computed without reading column data,
    and only the part files that contain a selected row are then read.
    """
    part_file = F.col("_metadata.file_name")
    position_hash = F.xxhash64(F.lit(seed), part_file, "_metadata.row_index")

    def sample_file(df: DataFrame) -> DataFrame:
        selected = (
            df.select(position_hash.alias("lot"), part_file.alias("part"))
            .orderBy("lot")
            .take(size)
        )
        hashes = [row.lot for row in selected]
        rank = F.array_position(F.lit(hashes).cast("array<bigint>"), position_hash)
        in_selected_part = part_file.isin([row.part for row in selected])
        return df.filter(in_selected_part & position_hash.isin(hashes)).select(
            rank.alias("draw"), "*"
        )

    samples = align_schemas(
        run_concurrently(_get_spark_session(landed), sample_file, landed.values())
    )
    return union_all(
        sample.select(F.lit(delivery.month).alias("month"), "*")
        for delivery, sample in zip(landed, samples)
    ).withColumn("draw", F.col("draw").cast("int"))


def landing_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report row and column counts for all trip files and reissues, to detect truncated files."""
    return measure_shapes(_read_all_trip_files(spark, data_dir))


def non_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report non-null counts for every trip file, to assess column completeness."""
    return count_filled(_read_all_trip_files(spark, data_dir))


def dtype_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare column types across the monthly files, to show what bronze has to reconcile."""
    return compare_types(
        read_landing_files(spark, require_landing_files(spark, data_dir))
    )


def landing_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of five rows per monthly file for manual inspection."""
    return draw_sample(
        read_landing_files(spark, require_landing_files(spark, data_dir))
    )


def _read_all_trip_files(spark: SparkSession, data_dir: str) -> DeliveryFrames:
    deliveries = require_landing_files(
        spark, data_dir, service="*", kind="{tripdata,reissue}"
    )
    return read_landing_files(spark, deliveries)


def _get_spark_session(landed: DeliveryFrames) -> SparkSession:
    return next(iter(landed.values())).sparkSession


def _dtype_column_name(delivery: LandingFile) -> str:
    period = delivery.table_name.partition("_tripdata_")[2]
    return "dtype_" + period.replace("-", "_")
