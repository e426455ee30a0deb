"""Trip-level star schema: a trip fact table with date, zone and payment dimensions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from meterlake.functions.numbers import as_id
from meterlake.layers.gold import (
    PAYMENT_TYPE_CARD,
    PAYMENT_TYPE_CASH,
    scratch_lake_with_silver,
)
from meterlake.layers.silver import ROUTE_COLUMNS, TIMESTAMP_COLUMNS, filter_valid_trips
from meterlake.operators.expectations import (
    NotNull,
    Relationship,
    Unique,
    enforce,
    evaluate,
)
from meterlake.operators.skew import broadcast_if_small
from meterlake.sources import storage
from meterlake.sources.deliveries import DEFAULT_YEAR
from meterlake.sources.lake import FILE_MONTH_COLUMNS, Lake
from meterlake.sources.schemas import create_single_row_df, union_all
from meterlake.sources.tables import VersionedTable
from meterlake.sources.zones import UNKNOWN_BOROUGH, read_zones

MEASURES = (
    "passenger_count",
    "trip_distance",
    "trip_duration_minutes",
    "fare_amount",
    "tip_amount",
    "total_amount",
)
PAYMENT_METHODS = {PAYMENT_TYPE_CARD: "card", PAYMENT_TYPE_CASH: "cash"}
OTHER_PAYMENT = 0

# Maps each foreign key in the fact table to its (dimension name, dimension key).
LINKS = {
    "pickup_date": ("dates", "date"),
    "pickup_location_id": ("zones", "location_id"),
    "dropoff_location_id": ("zones", "location_id"),
    "payment_key": ("payments", "payment_key"),
}

# Block size for numbering a trip's duplicates, so the work can be distributed across tasks.
FOREIGN_KEYS = 100_000


def trip_facts(trips: DataFrame) -> DataFrame:
    """Build one fact row per trip with a unique, deterministic surrogate key, ``trip_key``.

    The key combines the file month, a row hash and a sequence number among duplicate rows. It is
    independent of row order and of other months. Duplicates are numbered by counting, without a sort.
    """
    payment_type = F.col("payment_type")
    payment_key = F.when(payment_type.isin(*PAYMENT_METHODS), payment_type.cast("int"))
    facts = trips.select(
        *FILE_MONTH_COLUMNS,
        as_id("VendorID", "vendor_id"),
        *TIMESTAMP_COLUMNS,
        "pickup_date",
        *map(as_id, ROUTE_COLUMNS),
        payment_key.otherwise(OTHER_PAYMENT).alias("payment_key"),
        *MEASURES,
    )
    row_hash = F.md5(
        F.to_json(F.array(*(F.col(name).cast("string") for name in facts.columns)))
    )
    block_start = F.col("first_copy")
    duplicate_count = F.col("count")
    sequence_numbers = F.sequence(
        block_start, F.least(block_start + (FOREIGN_KEYS - 1), duplicate_count)
    )
    return (
        facts.groupBy(*facts.columns)
        .count()
        .withColumn(
            "first_copy",
            F.explode(F.sequence(F.lit(1), duplicate_count, F.lit(FOREIGN_KEYS))),
        )
        .hint("rebalance", *FILE_MONTH_COLUMNS, "first_copy")
        .withColumn("copy", F.explode(sequence_numbers))
        .select(
            F.concat_ws("-", *FILE_MONTH_COLUMNS, row_hash, "copy").alias("trip_key"),
            *facts.columns,
        )
    )


def build_star(
    lake: Lake, zones: DataFrame, year: int = DEFAULT_YEAR
) -> dict[str, int]:
    """Rebuild the facts and dimensions from silver; raise on a primary or foreign key violation.

    Returns the row count of each dimension, observed during the write.
    """
    lake.trip_facts.overwrite(trip_facts(filter_valid_trips(lake.silver.read(), year)))
    facts = lake.trip_facts.read()
    foreign_key_counts = storage.checkpoint_dataframe(_count_foreign_key_values(facts))
    row_counts = {
        "dates": _write_dimension(
            lake, "dates", _build_date_dimension(lake.spark, year)
        ),
        "zones": _write_dimension(
            lake, "zones", _build_zone_dimension(zones, foreign_key_counts)
        ),
        "payments": _write_dimension(lake, "payments", _payments(lake.spark)),
    }

    foreign_key_checks = [
        Relationship(column, _get_dimension_table(lake, name).read(), key)
        for column, (name, key) in LINKS.items()
    ]
    results = [
        evaluate(facts, [Unique("trip_key"), NotNull("trip_key")]),
        evaluate(foreign_key_counts, foreign_key_checks, weight=F.col("trips")),
    ]
    for name, key in dict(LINKS.values()).items():
        results.append(
            evaluate(
                _get_dimension_table(lake, name).read(), [Unique(key), NotNull(key)]
            )
        )
    enforce(union_all(results))
    return row_counts


def described_trips(
    lake: Lake, row_counts: Mapping[str, int] | None = None
) -> DataFrame:
    """Join the fact table to its dimensions to add ``weekday``, both boroughs and payment ``method``.

    Pass the ``row_counts`` just returned by :func:`build_star` to avoid recounting the dimensions.
    """
    row_counts = row_counts or {
        name: _get_dimension_table(lake, name).read().count()
        for name in dict(LINKS.values())
    }
    attributes: dict[str, Column] = {
        "pickup_date": F.col("weekday"),
        "pickup_location_id": F.col("borough").alias("pickup_borough"),
        "dropoff_location_id": F.col("borough").alias("dropoff_borough"),
        "payment_key": F.col("method"),
    }
    trips = lake.trip_facts.read()
    for column, (name, key) in LINKS.items():
        lookup = (
            _get_dimension_table(lake, name)
            .read()
            .select(F.col(key).alias(column), attributes[column])
        )
        trips = trips.join(broadcast_if_small(lookup, row_counts[name]), column, "left")
    return trips


def trip_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write silver and the star schema, and return each trip with its dimension attributes."""
    lake = scratch_lake_with_silver(spark, data_dir)
    row_counts = build_star(lake, read_zones(spark, data_dir))
    location_columns = (
        "pickup_location_id",
        "pickup_borough",
        "dropoff_location_id",
        "dropoff_borough",
    )
    return described_trips(lake, row_counts).select(
        "trip_key",
        "month",
        "pickup_datetime",
        "weekday",
        *location_columns,
        "method",
        "total_amount",
    )


def _get_dimension_table(lake: Lake, name: str) -> VersionedTable:
    return lake.mart(f"dimension_{name}")


def _write_dimension(lake: Lake, name: str, dimension: DataFrame) -> int:
    observation = Observation()
    _get_dimension_table(lake, name).overwrite(
        dimension.observe(observation, F.count("*").alias("rows"))
    )
    return observation.get["rows"]


def _count_foreign_key_values(facts: DataFrame) -> DataFrame:
    """Count ``trips`` per value of each foreign key, leaving the other keys null in that row.

    One grouping set per key keeps the result about as small as the dimensions. The number of key
    combinations would grow with the fact table.
    """
    return facts.groupingSets([[key] for key in LINKS], *LINKS).agg(
        F.count("*").alias("trips")
    )


def _build_date_dimension(spark: SparkSession, year: int) -> DataFrame:
    dates_sql = (
        f"explode(sequence(DATE '{year:04d}-01-01', DATE '{year:04d}-12-31')) AS date"
    )
    date_parts = (
        "weekday(date) + 1 AS weekday",
        "month(date) AS month",
        "quarter(date) AS quarter",
    )
    return (
        create_single_row_df(spark)
        .selectExpr(dates_sql)
        .selectExpr("date", *date_parts)
    )


def _build_zone_dimension(zones: DataFrame, foreign_key_counts: DataFrame) -> DataFrame:
    """Return the zone lookup plus an inferred member for each ID found only in the facts."""
    referenced_ids = (
        foreign_key_counts.select(
            F.explode(F.array(*ROUTE_COLUMNS)).alias("location_id")
        )
        .dropna()
        .distinct()
    )
    dimension = union_all(
        [zones, referenced_ids.join(zones, "location_id", "left_anti")]
    )
    return dimension.fillna({"borough": UNKNOWN_BOROUGH})


def _payments(spark: SparkSession) -> DataFrame:
    methods = {**PAYMENT_METHODS, OTHER_PAYMENT: "other"}
    method_map = F.create_map(
        *(F.lit(item) for pair in methods.items() for item in pair)
    )
    return create_single_row_df(spark).select(
        F.explode(method_map).alias("payment_key", "method")
    )
