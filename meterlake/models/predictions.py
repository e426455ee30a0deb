"""Trip duration and cash payment models, trained on earlier months to score a new month's trips."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.functions.clock import trip_seconds
from meterlake.functions.numbers import as_id, clamp
from meterlake.layers.gold import PAYMENT_TYPE_CARD, PAYMENT_TYPE_CASH
from meterlake.layers.silver import (
    ROUTE_COLUMNS,
    read_delivery_trips,
    filter_valid_trips,
)
from meterlake.operators.regression import fit_linear_predictor
from meterlake.operators.skew import broadcast_if_small
from meterlake.sources.deliveries import require_landing_files
from meterlake.sources.storage import checkpoint_dataframe
from meterlake.sources.zones import read_zones

# Records outside these limits are likely meter errors.
MAX_ORDINARY_MILES = 100
MIN_ORDINARY_MINUTES = 1
MAX_ORDINARY_MINUTES = 180

# Fallback prediction when there is no training data.
TYPICAL_MINUTES = 15

# Shrinkage strength: a route effect based on about this many trips gets half weight.
ROUTE_PRIOR_TRIPS = 100

SERVICE_ZONES = ("Core", "Outer", "Airport")

_LOG_MILES = (
    f"ln(least(greatest(trip_distance, 0.1), {MAX_ORDINARY_MILES})) AS log_miles"
)

# Three harmonics capture the two rush hours; interaction terms give weekends a separate curve.
_HOURLY_FOURIER_TERMS = [
    f"{func}({k} * pi() * hour / 12)" for k in (1, 2, 3) for func in ("sin", "cos")
]
DURATION_FEATURES = (
    "log_miles",
    "log_miles * log_miles",
    "same_zone",
    "weekend",
    *_HOURLY_FOURIER_TERMS,
    *(f"IF(weekend, {term}, 0)" for term in _HOURLY_FOURIER_TERMS),
)

CASH_FEATURES = (
    "log_miles",
    "log_miles * log_miles",
    "party",
    "weekend",
    *(f"hour = {hour}" for hour in range(1, 24)),
    *(
        f"{endpoint}_area <=> '{area}'"
        for endpoint in ("pickup", "dropoff")
        for area in SERVICE_ZONES
    ),
)


def filter_ordinary_trips(silver: DataFrame) -> DataFrame:
    """Return valid trips with a plausible distance and duration, adding unrounded ``minutes``."""
    return (
        filter_valid_trips(silver)
        .withColumn("minutes", trip_seconds() / 60)
        .filter(f"trip_distance > 0 AND trip_distance <= {MAX_ORDINARY_MILES}")
        .filter(f"minutes BETWEEN {MIN_ORDINARY_MINUTES} AND {MAX_ORDINARY_MINUTES}")
    )


def split_at_month(silver: DataFrame, month: int) -> tuple[DataFrame, DataFrame]:
    """Split by file month into a training set (before ``month``) and a test set (``month``)."""
    return silver.filter(f"month < '{month:02d}'"), silver.filter(
        f"month = '{month:02d}'"
    )


def predict_durations(history: DataFrame, new: DataFrame) -> DataFrame:
    """Return the actual and predicted duration in minutes of each ordinary trip in ``new``.

    Log duration is regressed on distance, time of day and weekend, then adjusted by a per-route
    effect. The back-transformed prediction approximates the median of similar trips, so it is
    robust to a few stuck meters.
    """

    def build_features(silver: DataFrame) -> DataFrame:
        return _with_time_and_distance_features(
            filter_ordinary_trips(silver)
        ).withColumn("same_zone", F.expr("pickup_location_id = dropoff_location_id"))

    training_df = _aggregate_training_cells(
        build_features(history),
        ["same_zone"],
        label="ln(minutes)",
        steps_per_log_mile=10,
    )
    log_minutes = fit_linear_predictor(
        training_df,
        DURATION_FEATURES,
        "gaussian",
        without_data=math.log(TYPICAL_MINUTES),
    )
    route_effect = F.sum(F.ln("minutes") - log_minutes) / (
        F.count("*") + ROUTE_PRIOR_TRIPS
    )
    minutes = F.exp(log_minutes + F.col("route_effect"))
    predicted = clamp(minutes, MIN_ORDINARY_MINUTES, MAX_ORDINARY_MINUTES)
    return _with_route_effect(
        build_features(new), build_features(history), route_effect
    ).select(
        "pickup_datetime",
        *map(as_id, ROUTE_COLUMNS),
        "trip_distance",
        F.col("minutes").alias("actual_minutes"),
        predicted.alias("predicted_minutes"),
    )


def predict_cash(history: DataFrame, new: DataFrame, zones: DataFrame) -> DataFrame:
    """Return the cash payment probability and, if known, the label of each valid trip in ``new``.

    Fits a logistic regression on time, distance, party size and the pickup and dropoff service
    zones, adjusted by a per-route effect. Amounts are deliberately excluded: cash tips are not
    recorded, so they would leak the label.
    """

    def build_features(silver: DataFrame) -> DataFrame:
        trips = _with_time_and_distance_features(filter_valid_trips(silver)).selectExpr(
            "*",
            "nanvl(passenger_count, 1) > 1 AS party",
            f"CASE payment_type WHEN {PAYMENT_TYPE_CASH} THEN true WHEN {PAYMENT_TYPE_CARD} THEN false END AS is_cash",
        )
        for endpoint in ("pickup", "dropoff"):
            join_key = f"{endpoint}_location_id"
            areas = zones.selectExpr(
                f"location_id AS {join_key}", f"service_zone AS {endpoint}_area"
            )
            trips = trips.join(areas, join_key, "left")
        return trips

    labeled_trips = build_features(history).filter("is_cash IS NOT NULL")
    group_cols = ["party", "pickup_area", "dropoff_area"]
    training_df = _aggregate_training_cells(
        labeled_trips, group_cols, label="int(is_cash)", steps_per_log_mile=2
    )
    log_odds = fit_linear_predictor(
        training_df, CASH_FEATURES, "binomial", without_data=0.0
    )
    probability = _sigmoid(log_odds)
    # One Newton step from the global model towards each route's observed share of cash trips.
    residual_sum = F.sum(F.col("is_cash").cast("int") - probability)
    route_effect = residual_sum / (
        F.sum(probability * (1 - probability)) + ROUTE_PRIOR_TRIPS / 4
    )
    return _with_route_effect(build_features(new), labeled_trips, route_effect).select(
        "pickup_datetime",
        *map(as_id, ROUTE_COLUMNS),
        "trip_distance",
        "is_cash",
        _sigmoid(log_odds + F.col("route_effect")).alias("cash_probability"),
    )


def trip_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict trip durations for the latest file, training on the earlier files."""
    return predict_durations(*_load_train_test_split(spark, data_dir))


def cash_payment_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict cash payment probabilities for the latest file, training on the earlier files."""
    return predict_cash(
        *_load_train_test_split(spark, data_dir), read_zones(spark, data_dir)
    )


def _load_train_test_split(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    deliveries = require_landing_files(spark, data_dir)
    latest_month = max(delivery.month for delivery in deliveries)
    return split_at_month(read_delivery_trips(spark, deliveries), int(latest_month))


def _with_time_and_distance_features(trips: DataFrame) -> DataFrame:
    return trips.selectExpr(
        "*",
        "hour(pickup_datetime) AS hour",
        "weekday(pickup_date) >= 5 AS weekend",
        _LOG_MILES,
    )


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def _with_route_effect(new: DataFrame, history: DataFrame, effect: Column) -> DataFrame:
    """Aggregate ``effect`` per route in ``history`` and join it to ``new``; unseen routes get 0."""
    routes = checkpoint_dataframe(
        history.groupBy(*ROUTE_COLUMNS).agg(effect.alias("route_effect"))
    )
    joined = new.join(
        broadcast_if_small(routes, routes.count()), list(ROUTE_COLUMNS), "left"
    )
    return joined.fillna({"route_effect": 0.0})


def _aggregate_training_cells(
    trips: DataFrame, group_cols: list[str], label: str, steps_per_log_mile: int
) -> DataFrame:
    """Group trips into weighted examples by hour, weekend, ``group_cols`` and distance bucket."""
    distance_bucket = F.expr(f"rint({steps_per_log_mile} * log_miles) AS band")
    return trips.groupBy("hour", "weekend", *group_cols, distance_bucket).agg(
        F.avg("log_miles").alias("log_miles"),
        F.expr(f"avg({label}) AS label"),
        F.expr("double(count(*)) AS weight"),
    )
