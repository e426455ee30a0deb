"""Data quality tests for silver and the published mart, and reconciliation across layers."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.functions.clock import picked_up_in
from meterlake.functions.money import exact_sum, unrounded_total
from meterlake.layers.bronze import load_bronze, to_bronze
from meterlake.layers.gold import publish_daily_revenue, scratch_lake_with_mart
from meterlake.layers.silver import (
    ROUTE_COLUMNS,
    TIMESTAMP_COLUMNS,
    build_silver,
    read_landing_trips,
)
from meterlake.operators.expectations import (
    AcceptedValues,
    NotNull,
    Relationship,
    Unique,
    enforce,
    evaluate,
)
from meterlake.sources.deliveries import DEFAULT_YEAR, require_landing_files
from meterlake.sources.lake import Lake
from meterlake.sources.schemas import union_all
from meterlake.sources.zones import read_zones

log = logging.getLogger(__name__)

MART_TESTS = (Unique("pickup_date"), NotNull("pickup_date"), NotNull("total_trips"))

# Payment types: card, cash, no charge, dispute. The flag marks records buffered in the cab.
PAYMENT_TYPES = (1, 2, 3, 4)
STORE_AND_FORWARD_FLAGS = ("Y", "N")


def check_published_mart(lake: Lake) -> DataFrame:
    """Test the stored mart and return the results. Raises if any test fails."""
    results = evaluate(lake.published_mart.read(), MART_TESTS)
    enforce(results)
    log.info("The published mart passes its %d tests", len(MART_TESTS))
    return results


def check_silver_columns(silver: DataFrame, zones: DataFrame) -> DataFrame:
    """Run not-null, accepted-value and referential integrity tests on all of silver in one scan.

    Silver intentionally retains invalid rows, so failures are reported rather than raised.
    """
    return evaluate(
        silver,
        [
            *(
                NotNull(column)
                for column in (*TIMESTAMP_COLUMNS, *ROUTE_COLUMNS, "passenger_count")
            ),
            AcceptedValues("payment_type", PAYMENT_TYPES),
            AcceptedValues("store_and_fwd_flag", STORE_AND_FORWARD_FLAGS),
            *(Relationship(column, zones, "location_id") for column in ROUTE_COLUMNS),
        ],
    )


def reconcile_layers(
    landing: DataFrame, lake: Lake, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Return trip counts and amounts for 'landing', 'bronze' and 'silver', which should match.

    Silver's trips are further broken down into 'invalid', 'other_year' and 'mart'. Amounts are
    summed exactly, so layers with the same rows produce identical totals.
    """
    all_rows = F.lit(True)
    is_valid = F.col("is_valid_trip")
    silver_conditions = {
        "silver": all_rows,
        "invalid": ~is_valid,
        "other_year": is_valid & ~picked_up_in(year),
    }
    mart = lake.published_mart.read().withColumnRenamed("total_revenue", "total_amount")
    return union_all(
        [
            _measure_items(landing, {"landing": all_rows}),
            _measure_items(lake.bronze.read(), {"bronze": all_rows}),
            _measure_items(lake.silver.read(), silver_conditions),
            _measure_items(
                mart, {"mart": all_rows}, trips_per_row=F.col("total_trips")
            ),
        ]
    )


def gold_mart_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the mart and test its key and trip counts. Raises if any test fails."""
    return check_published_mart(scratch_lake_with_mart(spark, data_dir))


def silver_column_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the trips with nulls, unknown codes or unmatched zones in each tested column."""
    return check_silver_columns(
        read_landing_trips(spark, data_dir), read_zones(spark, data_dir)
    )


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all three layers and reconcile trips and amounts to detect data loss or duplication."""
    lake = Lake.scratch(spark)
    landing_files = require_landing_files(spark, data_dir)
    load_bronze(lake, landing_files)
    build_silver(lake)
    publish_daily_revenue(lake)
    return reconcile_layers(to_bronze(spark, landing_files), lake)


def _measure_items(
    df: DataFrame,
    item_conditions: Mapping[str, Column],
    trips_per_row: Column | int = 1,
) -> DataFrame:
    """Sum the trips and amounts of the rows matching each item's condition in a single scan."""
    amount_columns = {
        item: F.when(condition, F.col("total_amount"))
        for item, condition in item_conditions.items()
    }
    agg_exprs, result_structs = [], []
    for item, condition in item_conditions.items():
        agg_exprs += [
            F.sum(F.when(condition, trips_per_row)).alias(f"{item}_trips"),
            *exact_sum(item),
        ]
        result_structs.append(
            F.struct(
                F.lit(item).alias("item"),
                F.zeroifnull(f"{item}_trips").alias("trips"),
                F.zeroifnull(unrounded_total(item)).alias("amount"),
            )
        )
    return (
        df.withColumns(amount_columns)
        .agg(*agg_exprs)
        .select(F.inline(F.array(*result_structs)))
    )
