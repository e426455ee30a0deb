"""Gold layer: the daily revenue mart.

The mart is built in two steps. :func:`daily_totals` aggregates trips into counts and exact sums,
which are additive across files and micro-batches; :func:`compute_mart_metrics` derives rounded
means and percentages from them. The batch, incremental and streaming marts share both steps, so
their results match to the cent.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.functions.money import (
    exact_sum,
    rounded_mean,
    rounded_percent,
    rounded_total,
)
from meterlake.layers.silver import (
    read_landing_trips,
    read_reporting_trips,
    filter_valid_trips,
)
from meterlake.sources.catalog import register
from meterlake.sources.deliveries import DEFAULT_YEAR
from meterlake.sources.lake import Lake

log = logging.getLogger(__name__)

# payment_type codes.
PAYMENT_TYPE_CARD = 1
PAYMENT_TYPE_CASH = 2

STAGING_VIEW = "staging_trips"
PUBLISHED_TABLE = "gold_daily_revenue"
PREVIEW_DAYS = 10

DAILY_KEYS = ("pickup_date",)
_SUM_COLUMNS = (
    "total_amount",
    "fare_amount",
    "tip_amount",
    "trip_distance",
    "trip_duration_minutes",
)


def daily_totals(trips: DataFrame, keys: Sequence[str] = DAILY_KEYS) -> DataFrame:
    """Aggregate valid trips into counts and exact sums per key.

    Partial aggregation emits one row per day per task before the shuffle, so busy days cause no skew.
    """
    return trips.groupBy(*keys).agg(
        F.count("*").alias("total_trips"),
        F.count("tip_amount").alias("known_tips"),
        F.count_if(F.col("payment_type") == PAYMENT_TYPE_CARD).alias("card_trips"),
        F.count_if(F.col("payment_type") == PAYMENT_TYPE_CASH).alias("cash_trips"),
        *(sum_expr for column in _SUM_COLUMNS for sum_expr in exact_sum(column)),
    )


def merge_totals(totals: DataFrame, keys: Sequence[str] = DAILY_KEYS) -> DataFrame:
    """Merge rows of :func:`daily_totals` that share a key."""
    sums = (
        F.expr(f"sum({name}) AS {name}") for name in totals.columns if name not in keys
    )
    return totals.groupBy(*keys).agg(*sums)


def compute_mart_metrics(
    totals: DataFrame, keys: Sequence[str] = DAILY_KEYS
) -> DataFrame:
    """Compute the mart's metrics from :func:`daily_totals`.

    Trips with a null tip are excluded from ``avg_tip``. Payment types other than card and cash
    still count toward ``total_trips``, so the two payment shares may add up to less than 100.
    """
    return totals.select(
        *keys,
        "total_trips",
        rounded_total("total_amount").alias("total_revenue"),
        rounded_mean("fare_amount", "total_trips").alias("avg_fare"),
        rounded_mean("tip_amount", "known_tips").alias("avg_tip"),
        rounded_mean("trip_distance", "total_trips").alias("avg_trip_distance"),
        rounded_mean("trip_duration_minutes", "total_trips").alias(
            "avg_trip_duration_minutes"
        ),
        rounded_percent("card_trips", "total_trips").alias("card_payment_share_pct"),
        rounded_percent("cash_trips", "total_trips").alias("cash_payment_share_pct"),
    )


def daily_revenue(trips: DataFrame, keys: Sequence[str] = DAILY_KEYS) -> DataFrame:
    """Compute trip counts, revenue, trip averages and payment shares per pickup date."""
    return compute_mart_metrics(daily_totals(trips, keys), keys)


def first_days(mart: DataFrame, days: int = PREVIEW_DAYS) -> DataFrame:
    """Return the earliest days of a mart, where bad dates from reset meter clocks appear."""
    return mart.orderBy("pickup_date").limit(days)


def build_daily_revenue(lake: Lake) -> DataFrame:
    """Rebuild and return the mart for all pickup years from the silver table, logging a preview."""
    lake.daily_revenue.overwrite(daily_revenue(filter_valid_trips(lake.silver.read())))
    mart = lake.daily_revenue.read()
    if log.isEnabledFor(logging.INFO):
        log.info(
            "First days of the mart:\n%s",
            first_days(mart).toPandas().to_string(index=False),
        )
    return mart.orderBy("pickup_date")


def publish_daily_revenue(
    lake: Lake, year: int = DEFAULT_YEAR, table_name: str | None = None
) -> DataFrame:
    """Rebuild, publish and return the mart for one pickup year.

    If ``table_name`` is given, silver is exposed as the temporary view ``staging_trips``, and the
    mart built from that view is registered as ``table_name``. Otherwise the catalog is unchanged.
    """
    silver = lake.silver.read()
    if table_name:
        silver.createOrReplaceTempView(STAGING_VIEW)
        silver = lake.spark.table(STAGING_VIEW)
    return publish_mart(
        lake, daily_revenue(filter_valid_trips(silver, year)), table_name
    )


def publish_mart(
    lake: Lake, mart: DataFrame, table_name: str | None = None
) -> DataFrame:
    """Write ``mart`` as the next published version and register it as ``table_name``, if given."""
    version = lake.published_mart.overwrite(mart)
    log.info("Published version %d of the mart", version)
    published = lake.published_mart.current()
    if table_name:
        register(published, table_name)
    return published.read().orderBy("pickup_date")


def scratch_lake_with_silver(spark: SparkSession, landing_dir: str) -> Lake:
    """Create a scratch lake with only the silver table, for ad hoc runs of downstream jobs."""
    lake = Lake.scratch(spark)
    lake.silver.overwrite(read_landing_trips(spark, landing_dir))
    return lake


def scratch_lake_with_mart(spark: SparkSession, landing_dir: str) -> Lake:
    """Create a scratch lake with only the published mart, built in one pass over landing files."""
    lake = Lake.scratch(spark)
    lake.published_mart.overwrite(
        daily_revenue(read_reporting_trips(spark, landing_dir))
    )
    return lake


def gold_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write silver and return the daily mart for all pickup years, including misdated trips."""
    return build_daily_revenue(scratch_lake_with_silver(spark, data_dir))


def gold_daily_revenue_year(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Write silver and return the consumer-facing mart for trips picked up in ``year``."""
    return publish_daily_revenue(
        scratch_lake_with_silver(spark, data_dir), year, PUBLISHED_TABLE
    )


def mart_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the published mart and return its first ten days for a spot check."""
    return first_days(scratch_lake_with_mart(spark, data_dir).published_mart.read())
