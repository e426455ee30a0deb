"""Audits of the bronze table: load counts, source lineage and schema differences."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterlake.layers.bronze import LINEAGE_COLUMNS, bronze_ingest
from meterlake.sources.deliveries import DEFAULT_YEAR, require_landing_files

PREVIEW_ROWS = 5

# Columns needed to trace a yellow taxi trip back to its row in the source file.
IDENTIFYING_COLUMNS = (
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    "PULocationID",
    "DOLocationID",
    "total_amount",
)

# Status labels for the column comparison, in Spanish as its consumers expect.
IN_BOTH = "común"
ONLY_RAW = "solo_en_raw"
ONLY_BRONZE = "solo_en_bronze"


def file_month(bronze: DataFrame, year: int, month: int) -> DataFrame:
    """Return one monthly file's rows, regardless of trip date. Reads only that partition."""
    return bronze.filter(f"year = '{year:04d}' AND month = '{month:02d}'")


def preview(df: DataFrame, num_rows: int = PREVIEW_ROWS) -> DataFrame:
    """Return up to ``num_rows`` arbitrary rows for inspection."""
    return df.limit(num_rows)


def audit_loads(bronze: DataFrame) -> DataFrame:
    """Count rows, batches and rows with missing lineage per file month, plus an 'all' total."""
    missing_lineage_sql = " OR ".join(
        f"{name} IS NULL" if name == "ingestion_timestamp" else f"nvl({name}, '') = ''"
        for name in LINEAGE_COLUMNS
    )
    batch_counts = bronze.groupBy("year", "month", "batch_id").agg(
        F.count("*").alias("rows"),
        F.expr(f"count_if({missing_lineage_sql}) AS lacking"),
    )
    # Grouping sets produce no total for an empty table, so add a zero-count row to guarantee one.
    zero_total_row = bronze.sparkSession.sql(
        "SELECT 'all', 'all', string(NULL), 0L, 0L"
    )
    month_and_total_sql = "stack(2, year, month, 'all', 'all') AS (year, month)"
    return (
        batch_counts.selectExpr(month_and_total_sql, "batch_id", "rows", "lacking")
        .union(zero_total_row)
        .groupBy("year", "month")
        .agg(
            F.sum("rows").alias("row_count"),
            F.count_distinct("batch_id").alias("batches"),
            F.sum("lacking").alias("rows_without_lineage"),
        )
        .orderBy("year", "month")
    )


def list_columns(df: DataFrame) -> DataFrame:
    """Return the schema as rows of ``position``, ``column_name``, ``dtype`` and ``nullable``."""
    names, dtypes = zip(*df.dtypes)
    positions = pa.array(range(1, len(names) + 1), pa.int32())
    nullable = [field.nullable for field in df.schema]
    columns = {
        "position": positions,
        "column_name": names,
        "dtype": dtypes,
        "nullable": nullable,
    }
    return df.sparkSession.createDataFrame(pa.table(columns))


def compare_columns(
    raw: DataFrame, bronze: DataFrame, only_differences: bool = False
) -> DataFrame:
    """Report whether each column name appears in the landing file, in bronze or in both.

    ``other_spelling`` links column names that differ only by case.
    """
    raw_columns = list_columns(raw).selectExpr("column_name AS raw_name")
    bronze_columns = list_columns(bronze).selectExpr(
        "column_name AS bronze_name", "dtype"
    )
    case_insensitive_window = Window.partitionBy(
        F.expr("lower(coalesce(raw_name, bronze_name))")
    )
    other_spelling = F.when(
        F.isnull("raw_name"), F.max("raw_name").over(case_insensitive_window)
    ).when(F.isnull("bronze_name"), F.max("bronze_name").over(case_insensitive_window))
    comparison = raw_columns.join(
        bronze_columns, F.expr("raw_name = bronze_name"), "full"
    ).select(
        F.expr("coalesce(raw_name, bronze_name) AS columna"),
        F.isnotnull("raw_name").alias("en_raw"),
        F.isnotnull("bronze_name").alias("en_bronze"),
        F.when(F.isnull("bronze_name"), ONLY_RAW)
        .when(F.isnull("raw_name"), ONLY_BRONZE)
        .otherwise(IN_BOTH)
        .alias("estado"),
        F.col("dtype").alias("bronze_dtype"),
        other_spelling.alias("other_spelling"),
    )
    if only_differences:
        comparison = comparison.filter(F.col("estado") != IN_BOTH)
    return comparison.orderBy("estado", "columna")


def bronze_month_slice(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR, month: int = 1
) -> DataFrame:
    """Load bronze and return one monthly file's rows with lineage, to trace them to their source."""
    month_df = file_month(bronze_ingest(spark, data_dir), year, month)
    return month_df.select(*IDENTIFYING_COLUMNS, *LINEAGE_COLUMNS)


def bronze_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load bronze and count its rows and batches to verify that each file was loaded once."""
    return audit_loads(bronze_ingest(spark, data_dir))


def bronze_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load bronze and list its columns and types as downstream queries see them."""
    return list_columns(bronze_ingest(spark, data_dir))


def column_status(
    spark: SparkSession, data_dir: str, only_differences: bool = False
) -> DataFrame:
    """Load bronze and compare its columns with the latest file's to show what ingestion changed."""
    latest_file_df = spark.read.parquet(require_landing_files(spark, data_dir)[-1].path)
    return compare_columns(
        latest_file_df, bronze_ingest(spark, data_dir), only_differences
    )


def column_status_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load bronze and list only the column names that differ between it and the latest file."""
    return column_status(spark, data_dir, only_differences=True)
