"""Detect schema drift between the files of each folder in a landing listing.

File counts can be heavily skewed by folder. Per-folder results are therefore computed with
aggregations, and joins back to the individual files are salted by file path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F

from meterlake.functions import files
from meterlake.operators.skew import salt, salted_join, collect_salts
from meterlake.sources.deliveries import DEFAULT_SERVICE, DEFAULT_YEAR
from meterlake.sources.listing import read_file_listing
from meterlake.sources.schemas import WIDENED_TYPES


def drifting_columns(
    listing: DataFrame, service: str = DEFAULT_SERVICE, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Return, per folder, columns whose type or presence varies across files selected for ingestion.

    Names are case-sensitive, and a missing column counts as an additional type.
    """
    return _detect_drift(_selected_schemas(listing, service, year)).drop("salts")


def drifting_types_by_file(
    listing: DataFrame, service: str = DEFAULT_SERVICE, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Return each file's type for its folder's :func:`drifting_columns`, or null if missing."""
    schemas = _selected_schemas(listing, service, year)
    drift = _detect_drift(schemas).select("folder", "column_name", "salts")
    file_types = schemas.withColumn("types", files.types_by_name("entries"))
    return salted_join(file_types, drift, "folder").selectExpr(
        "folder",
        "file_path",
        "column_name",
        "try_element_at(types, column_name) AS dtype",
    )


def respelled_columns(
    listing: DataFrame, service: str = DEFAULT_SERVICE, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Return the columns of each file that bronze would store with different casing.

    Bronze keeps the casing of the first occurrence, ordered by file path and column position.
    """
    schemas = _selected_schemas(listing, service, year).selectExpr(
        "folder", "salt", "file_path", "array_distinct(entries.name) AS names"
    )
    exploded_names = schemas.selectExpr("*", "posexplode(names) AS (place, name)")
    collisions = (
        _group_by_bronze_column(
            exploded_names.withColumn("lower_name", F.lower("name"))
        )
        .agg(
            F.expr("min_by(name, struct(file_path, place)) AS bronze_name"),
            F.expr("min(name) <> max(name) AS contested"),
            collect_salts(),
        )
        .filter("contested")
    )
    case_variants_expr = (
        "filter(names, name -> lower(name) = lower_name AND name <> bronze_name)"
    )
    return salted_join(schemas, collisions, "folder").selectExpr(
        "folder",
        "file_path",
        f"explode({case_variants_expr}) AS raw_name",
        "bronze_name",
    )


def merge_schemas(
    listing: DataFrame, service: str = DEFAULT_SERVICE, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Return the bronze schema that each folder would produce, excluding lineage columns.

    ``conflict`` marks columns that still have several types after widening, which fails the load.
    """
    entries = (
        _selected_schemas(listing, service, year)
        .withColumn("names", files.lowercase_column_names("entries"))
        .selectExpr(
            "folder", "file_path", "names", "posexplode(entries) AS (place, entry)"
        )
        .selectExpr(
            "folder",
            "file_path",
            "place",
            "entry.name",
            f"IF(entry.dtype IN {WIDENED_TYPES}, 'double', entry.dtype) AS dtype",
            "names[place] AS lower_name",
            "array_position(names, names[place]) = place + 1 AS first_in_file",
        )
    )
    columns = _group_by_bronze_column(entries).agg(
        F.expr("min(struct(file_path, place, name, dtype)) AS earliest"),
        F.count_if("first_in_file").alias("files_with_column"),
        F.expr("min(dtype) <> max(dtype) AS conflict"),
    )
    return columns.select(
        "folder",
        F.col("earliest.name").alias("column_name"),
        F.row_number()
        .over(Window.partitionBy("folder").orderBy("earliest"))
        .alias("position"),
        F.col("earliest.dtype").alias("bronze_dtype"),
        "files_with_column",
        "conflict",
    )


def trace_schema_changes(listing: DataFrame) -> DataFrame:
    """Return the columns 'added', 'removed' or 'retyped' between consecutive monthly files.

    The window is partitioned by folder and service. Paths are unique, so each partition has at
    most one file per month and stays small.
    """
    history_window = Window.partitionBy("folder", "service_type").orderBy("period")
    changed = (
        listing.filter(files.is_monthly() & F.isnotnull("file_schema"))
        .select(
            "file_path",
            files.folder().alias("folder"),
            files.monthly_service().alias("service_type"),
            files.monthly_period().alias("period"),
            files.schema_entries().alias("entries"),
        )
        .withColumn("previous_month", F.lag("period").over(history_window))
        .withColumn("previous", F.lag("entries").over(history_window))
        .filter("entries <> previous")
        .withColumn("old", files.types_by_name("previous"))
        .withColumn("new", files.types_by_name("entries"))
    )
    type_pairs_expr = (
        "map_zip_with(old, new, (name, was, now) -> struct(was AS was, now AS now))"
    )
    return (
        changed.selectExpr("*", f"explode({type_pairs_expr}) AS (name, types)")
        .filter("types.was IS DISTINCT FROM types.now")
        .selectExpr(
            "file_path",
            "previous_month",
            "name AS column_name",
            """CASE WHEN types.was IS NULL THEN 'added'
                    WHEN types.now IS NULL THEN 'removed'
                    ELSE 'retyped' END AS change""",
            "types.was AS old_dtype",
            "types.now AS new_dtype",
        )
    )


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the drifting columns that would fail a single scan of each listed folder."""
    return drifting_columns(read_file_listing(spark, data_dir))


def schema_drift_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report drifting column types per file, to identify which delivery differs."""
    return drifting_types_by_file(read_file_listing(spark, data_dir))


def case_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report landing columns whose casing changes in bronze, for case-sensitive consumers."""
    return respelled_columns(read_file_listing(spark, data_dir))


def bronze_merged_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview each listed folder's bronze schema, to find type conflicts before loading."""
    return merge_schemas(read_file_listing(spark, data_dir))


def schema_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each listed folder's schema history, to show when an upstream change occurred."""
    return trace_schema_changes(read_file_listing(spark, data_dir))


def _selected_schemas(listing: DataFrame, service: str, year: int) -> DataFrame:
    return listing.filter(
        files.is_selected(service, year) & F.isnotnull("file_schema")
    ).select(
        files.folder().alias("folder"),
        salt("file_path"),
        "file_path",
        files.schema_entries().alias("entries"),
    )


def _group_by_bronze_column(entries: DataFrame) -> GroupedData:
    # String aggregates use sort-based aggregation, and folder paths share long prefixes. Leading
    # the grouping key with a hash short-circuits nearly every comparison.
    return entries.groupBy(F.xxhash64("folder", "lower_name"), "folder", "lower_name")


def _detect_drift(schemas: DataFrame) -> DataFrame:
    folder_stats = schemas.groupBy("folder").agg(
        F.count("*").alias("files"), collect_salts()
    )
    typed_columns = F.explode(files.types_by_name("entries")).alias(
        "column_name", "dtype"
    )
    column_stats = (
        schemas.select("folder", typed_columns)
        .groupBy("folder", "column_name")
        .agg(
            F.count("*").alias("files_with_column"),
            F.count_distinct("dtype").alias("dtypes"),
        )
    )
    return (
        column_stats.join(folder_stats, "folder")
        .selectExpr(
            "folder",
            "column_name",
            "files",
            "files_with_column",
            "dtypes + IF(files_with_column < files, 1, 0) AS dtype_count",
            "salts",
        )
        .filter("dtype_count > 1")
    )
