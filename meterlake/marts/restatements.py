"""Restate fleet earnings that the published mart overstates or understates.

A reversal has the same vendor, timestamps and route as its trip, with the total negated. Records
are matched by counting each record type per key, which avoids a join explosion on duplicate trips.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterlake.functions.clock import month_label, picked_up_in
from meterlake.functions.numbers import is_finite
from meterlake.functions.validity import is_valid_trip
from meterlake.layers.gold import PAYMENT_TYPE_CARD, PAYMENT_TYPE_CASH
from meterlake.layers.silver import (
    ROUTE_COLUMNS,
    TIMESTAMP_COLUMNS,
    read_landing_trips,
    read_reporting_trips,
)
from meterlake.sources.deliveries import DEFAULT_YEAR

# Steps from published to settled revenue, mapped to SQL for each key's trip count contribution.
BRIDGE_STEPS = {
    "published": "valid",
    "no_passenger_count": "uncounted",
    "repeated": "1 - valid - uncounted",
    "refunded": "-least(reversals, 1)",
    "settled": "1 - least(reversals, 1)",
}

# Tips are compared within fare bands of this width, in dollars. The top band is open-ended.
FARE_BAND_WIDTH = 5
TOP_FARE_BAND = 100


def net_of_reversals(silver: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Return daily gross and cancelled trip counts, with revenue before and after refunds.

    Reversals fail validation, so the daily mart drops them but keeps the original trips. Here, *m*
    reversals cancel min(*n*, *m*) of *n* identical trips, and unmatched reversals are ignored.
    """
    return (
        _count_records(silver, year, valid=F.col("is_valid_trip"))
        .withColumn("cancelled", F.least("valid", "reversals"))
        .groupBy("pickup_date")
        .agg(
            F.sum("valid").alias("gross_trips"),
            F.sum("cancelled").alias("cancelled_trips"),
            _revenue("valid").alias("gross_revenue"),
            _revenue("valid - cancelled").alias("net_revenue"),
        )
    )


def bridge_revenue(silver: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Return the bridge from 'published' to 'settled' trips and revenue per pickup month.

    'no_passenger_count' adds paid trips that are invalid only because the passenger count is null,
    'repeated' deduplicates trips, and 'refunded' removes trips that have a reversal. Values are
    signed, so the first four steps sum to the last.
    """
    missing_count_only = F.isnull("passenger_count") & is_valid_trip(
        ignoring="passengers_non_negative"
    )
    step_structs = (
        F.struct(
            F.lit(position).alias("position"),
            F.lit(step).alias("step"),
            F.sum(F.expr(trip_count_sql)).alias("trips"),
            _revenue(trip_count_sql).alias("revenue"),
        )
        for position, (step, trip_count_sql) in enumerate(BRIDGE_STEPS.items(), start=1)
    )
    return (
        _count_records(
            silver, year, valid=F.col("is_valid_trip"), uncounted=missing_count_only
        )
        .groupBy(F.trunc("pickup_date", "month").alias("first_day"))
        .agg(F.array(*step_structs).alias("steps"))
        .select(month_label("first_day").alias("pickup_month"), F.inline("steps"))
    )


def estimate_cash_tips(trips: DataFrame) -> DataFrame:
    """Return the daily average tip, both as recorded and with cash tips imputed.

    Meters do not record cash tips, so the mart's ``avg_tip`` falls as the cash share rises. Each
    cash tip is imputed as the average card tip for the same month and fare band, falling back to
    the recorded tip if there are no such card trips. Trips with a null or non-finite fare or tip
    are excluded.
    """
    fare_band = F.floor(F.least("fare_amount", F.lit(TOP_FARE_BAND)) / FARE_BAND_WIDTH)
    is_card = F.col("payment_type") == PAYMENT_TYPE_CARD
    is_cash = F.col("payment_type") == PAYMENT_TYPE_CASH
    tip = F.col("tip_amount")
    band_totals = (
        trips.filter(is_finite("fare_amount") & is_finite("tip_amount"))
        .groupBy("pickup_date", fare_band.alias("band"))
        .agg(
            F.count("*").alias("trips"),
            F.sum(tip).alias("tips"),
            F.count_if(is_card).alias("card_trips"),
            F.sum(F.when(is_card, tip)).alias("card_tips"),
            F.count_if(is_cash).alias("cash_trips"),
            F.sum(F.when(is_cash, tip)).alias("cash_tips"),
        )
    )
    band_window = Window.partitionBy(F.trunc("pickup_date", "month"), "band")
    avg_card_tip = F.try_divide(
        F.sum("card_tips").over(band_window), F.sum("card_trips").over(band_window)
    )
    unrecorded_tips = F.zeroifnull(
        F.col("cash_trips") * avg_card_tip - F.col("cash_tips")
    )
    return (
        band_totals.withColumn("unrecorded", unrecorded_tips)
        .groupBy("pickup_date")
        .agg(
            F.sum("trips").alias("trips"),
            F.sum("cash_trips").alias("cash_trips"),
            F.sum("unrecorded").alias("unrecorded_tips"),
            (F.sum("tips") / F.sum("trips")).alias("recorded_avg_tip"),
            ((F.sum("tips") + F.sum("unrecorded")) / F.sum("trips")).alias(
                "estimated_avg_tip"
            ),
        )
    )


def reversal_netting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue net of refunded trips, which the published mart still includes."""
    return net_of_reversals(read_landing_trips(spark, data_dir))


def revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly bridge from published to settled revenue for accounting reconciliation."""
    return bridge_revenue(read_landing_trips(spark, data_dir))


def cash_tip_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily average tips with cash tips imputed, so the payment mix does not bias them."""
    return estimate_cash_tips(read_reporting_trips(spark, data_dir))


def _count_records(silver: DataFrame, year: int, **conditions: Column) -> DataFrame:
    """Count ``reversals`` and the records matching each condition, per trip key in ``year``.

    Keys with no record matching any of ``conditions`` are dropped.
    """
    flags = {**conditions, "reversals": F.col("total_amount") < 0}
    return (
        silver.filter(picked_up_in(year))
        .withColumns(flags)
        .filter(" OR ".join(flags))
        .groupBy(
            *TIMESTAMP_COLUMNS,
            *ROUTE_COLUMNS,
            "VendorID",
            F.abs("total_amount").alias("amount"),
        )
        .agg(*(F.count_if(flag).alias(flag) for flag in flags))
        .filter(f"{' + '.join(conditions)} > 0")
        .withColumn("pickup_date", F.col("pickup_datetime").cast("date"))
    )


def _revenue(trip_count_sql: str) -> Column:
    # A zero trip count must contribute zero revenue, even if the amount is NaN or infinite.
    return F.expr(f"sum(IF({trip_count_sql} = 0, 0, ({trip_count_sql}) * amount))")
