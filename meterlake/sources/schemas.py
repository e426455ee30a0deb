"""Resolve schema drift in column types, name casing and column order across DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType, StructField, StructType

# Numeric types that drift between monthly source files. All are widened to double.
WIDENED_TYPES = ("int", "bigint", "float")


class SchemaError(ValueError):
    """Raised when columns are missing or have conflicts that type widening cannot resolve."""


def quoted(name: str) -> str:
    """Backtick-quote a column name so that dots and spaces are safe in SQL."""
    return "`" + name.replace("`", "``") + "`"


def widen_schema(schema: StructType) -> StructType:
    """Return ``schema`` with every int, bigint and float column widened to double."""
    return StructType(
        [
            (
                StructField(field.name, DoubleType())
                if field.dataType.simpleString() in WIDENED_TYPES
                else field
            )
            for field in schema
        ]
    )


def merge_schemas(schemas: Iterable[StructType]) -> StructType:
    """Merge ``schemas`` by case-insensitive column name, keeping the first occurrence's casing."""
    merged_fields: dict[str, StructField] = {}
    for schema in schemas:
        for field in schema:
            existing = merged_fields.setdefault(
                field.name.lower(), StructField(field.name, field.dataType)
            )
            if existing.dataType.simpleString() != field.dataType.simpleString():
                raise SchemaError(
                    f"Column {existing.name} is both {existing.dataType.simpleString()} "
                    f"and {field.dataType.simpleString()}"
                )
    return StructType(list(merged_fields.values()))


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select, rename and cast columns to match ``schema``, filling missing columns with null."""
    source_fields = {field.name.lower(): field for field in df.schema}

    def build_expr(target_field: StructField) -> str:
        source_field = source_fields.get(target_field.name.lower())
        if source_field and source_field.dataType == target_field.dataType:
            return quoted(source_field.name)
        source_expr = quoted(source_field.name) if source_field else "NULL"
        return f"CAST({source_expr} AS {target_field.dataType.simpleString()})"

    return df.selectExpr(
        *(f"{build_expr(field)} AS {quoted(field.name)}" for field in schema)
    )


def align_schemas(dfs: Sequence[DataFrame]) -> list[DataFrame]:
    """Conform the DataFrames to their merged, widened schema so they can be unioned."""
    schema = merge_schemas(widen_schema(df.schema) for df in dfs)
    return [conform_to_schema(df, schema) for df in dfs]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def create_single_row_df(spark: SparkSession) -> DataFrame:
    """Create a DataFrame with one row and no columns, for selecting literals."""
    return spark.range(1, numPartitions=1).select()
