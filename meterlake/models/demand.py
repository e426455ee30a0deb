"""Zone demand models: clustering by hourly demand profile and a two-week pickup forecast."""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping, Sequence
from datetime import date, timedelta

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.functions.numbers import as_id
from meterlake.layers.silver import read_reporting_trips
from meterlake.sources.storage import checkpoint_dataframe
from meterlake.sources.zones import read_zones

ZONE_CLUSTER_COUNT = 4
MIN_PROFILE_TRIPS = 20

# Maximum number of k-means seeds to try to get a result with no empty clusters.
CLUSTER_SEEDS = 50

FORECAST_START = date(2023, 3, 18)
FORECAST_DAYS = 14

# Half-life of the exponential decay applied to past trips when computing a zone's share.
HALF_LIFE_DAYS = 56

# Lookback windows for the median demand level of the fleet and of a single zone.
LEVEL_DAYS = 14
ZONE_LEVEL_DAYS = 7

TREND_DAMPING = 0.5

# Relative volatility of a zone's level on top of sampling noise, and the number of standard
# deviations from the zone's long-run mean at which a level shift has 50% probability.
LEVEL_VOLATILITY = 0.1
SHIFT_DEVIATIONS = 4

# Shrinkage prior: at this many trips per weekday, a zone's own weekly seasonality gets 50% weight.
WEEKDAY_PRIOR_TRIPS = 500


def cluster_zones(trips: DataFrame, kinds: int = ZONE_CLUSTER_COUNT) -> DataFrame:
    """Cluster pickup zones by their share of trips per hour of day, running k-means to convergence.

    Counts are normalised to shares so zones with similar patterns cluster together regardless of
    volume. Clusters are numbered from 1 by their lowest zone ID. There are fewer than ``kinds``
    clusters only if there are fewer distinct profiles.
    """
    profiles = checkpoint_dataframe(
        trips.groupBy(
            as_id("pickup_location_id"), F.hour("pickup_datetime").alias("hour")
        )
        .count()
        .groupBy("pickup_location_id")
        .agg(F.sum("count").alias("trips"), _counts_by("hour", 24).alias("by_hour"))
        .filter(f"trips >= {MIN_PROFILE_TRIPS}")
        .selectExpr(
            "pickup_location_id",
            "trips",
            "int(array_position(by_hour, array_max(by_hour)) - 1) AS peak_hour",
            "transform(by_hour, count -> count / trips) AS shares",
        )
        .withColumn("features", array_to_vector("shares"))
        .sortWithinPartitions("pickup_location_id")
    )
    clustered = _k_means(
        profiles, min(kinds, profiles.select("shares").distinct().count())
    )
    min_zone_ids = (
        clustered.groupBy("prediction")
        .agg(F.min("pickup_location_id").alias("first"))
        .collect()
    )
    ordered_labels = F.lit(
        [row.prediction for row in sorted(min_zone_ids, key=lambda row: row.first)]
    )
    cluster_id = F.array_position(
        ordered_labels.cast("array<int>"), F.col("prediction")
    ).cast("int")
    return clustered.select(
        "pickup_location_id", "trips", "peak_hour", cluster_id.alias("cluster")
    )


def forecast_pickups(
    trips: DataFrame,
    zones: DataFrame,
    start: date = FORECAST_START,
    horizon_days: int = FORECAST_DAYS,
) -> DataFrame:
    """Return forecast and actual pickups for each of ``zones`` over ``horizon_days`` from ``start``.

    The model trains on all trips strictly before ``start``. Most zones are too sparse to model
    individually, so the forecast is top-down: the fleet's daily total is allocated by each zone's
    recency-weighted share of past trips. The share is adjusted for the zone's weekly seasonality,
    which is shrunk towards the fleet's for low-volume zones.

    The share is unreliable for a zone that has opened, closed or had a one-day spike. Such a zone is
    forecast from its recent daily median and excluded from the fleet totals.
    """
    horizon = [start + timedelta(offset) for offset in range(horizon_days)]
    daily_counts = checkpoint_dataframe(
        trips.filter(F.col("pickup_date") <= horizon[-1])
        .groupBy(as_id("pickup_location_id", "location_id"), "pickup_date")
        .count()
    )
    history = daily_counts.filter(F.col("pickup_date") < start)
    zone_history = checkpoint_dataframe(_summarize_zone_history(history, start))
    history_by_date = history.join(zone_history, "location_id").groupBy("pickup_date")
    fleet_totals = dict(
        history_by_date.agg(F.sum(F.col("count") * F.col("steadiness"))).collect()
    )
    fleet_totals = {day: total for day, total in fleet_totals.items() if total > 0}
    weighted_trips = {
        day: total * _recency_weight((start - day).days)
        for day, total in fleet_totals.items()
    }
    fleet_trips = max(sum(weighted_trips.values()), 1)

    weekday = F.weekday("pickup_date")
    level = F.col("level")
    stability = F.col("steadiness")
    expected_weekday_trips = F.col("trips") * (F.col("fleet_on_weekday") / fleet_trips)
    weekday_factor = (F.col("by_weekday")[weekday] + WEEKDAY_PRIOR_TRIPS) / (
        expected_weekday_trips + WEEKDAY_PRIOR_TRIPS
    )
    top_down_forecast = (
        F.col("fleet_forecast") * F.col("trips") / fleet_trips * weekday_factor
    )
    # Apply the fleet's weekly seasonality only to the extent that the zone followed it last week.
    seasonal_level = level * 7 * F.col("fleet_on_weekday") / fleet_trips
    local_forecast = F.sort_array(
        F.array(level, seasonal_level, F.col("last_week")[weekday])
    )[1]
    forecast = stability * top_down_forecast + (1 - stability) * local_forecast
    return (
        zones.select("location_id")
        .join(zone_history, "location_id", "left")
        .select("*", _generate_fleet_forecast(fleet_totals, weighted_trips, horizon))
        .join(daily_counts, ["location_id", "pickup_date"], "left")
        .select(
            "location_id",
            "pickup_date",
            F.zeroifnull("count").alias("actual_trips"),
            F.zeroifnull(forecast).alias("forecast_trips"),
        )
    )


def zone_demand_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group pickup zones into four clusters, such as commuter or nightlife, for shift planning."""
    return cluster_zones(read_reporting_trips(spark, data_dir))


def zone_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual pickups per zone for the last two weeks of the quarter."""
    return forecast_pickups(
        read_reporting_trips(spark, data_dir), read_zones(spark, data_dir)
    )


def _counts_by(bucket_sql: str, num_buckets: int, count_sql: str = "count") -> Column:
    """Sum ``count_sql`` into an array indexed by the zero-based value of ``bucket_sql``."""
    totals = (
        f"sum(IF({bucket_sql} = {bucket}, {count_sql}, 0))"
        for bucket in range(num_buckets)
    )
    return F.expr(f"array({', '.join(totals)})")


def _k_means(profiles: DataFrame, num_clusters: int) -> DataFrame:
    if num_clusters < 2:
        return profiles.withColumn("prediction", F.lit(0))
    for seed in range(CLUSTER_SEEDS):
        model = KMeans(k=num_clusters, seed=seed, tol=1e-9, maxIter=1000).fit(profiles)
        if np.count_nonzero(model.summary.clusterSizes) == num_clusters:
            return model.transform(profiles)
    raise RuntimeError(
        f"k-means left a cluster empty from each of {CLUSTER_SEEDS} starts"
    )


def _recency_weight(age_in_days: int | Column) -> float | Column:
    return 0.5 ** (age_in_days / HALF_LIFE_DAYS)


def _summarize_zone_history(history: DataFrame, start: date) -> DataFrame:
    """Compute each zone's recency-weighted ``trips`` and ``by_weekday`` totals, ``last_week`` counts,
    recent median ``level`` and ``steadiness`` (the probability that the level has not shifted).
    """
    date_rows = history.select("pickup_date").distinct().collect()
    ages = sorted((start - day).days for (day,) in date_rows)
    recent_count_exprs = (
        F.when(
            F.max("age") >= age,
            F.sum(F.when(F.col("age") == age, F.col("count")).otherwise(0)),
        )
        for age in ages[:ZONE_LEVEL_DAYS] or [0]
    )
    recent_counts = F.col("latest")
    num_days = F.size("latest")
    level = (
        recent_counts[F.shiftright(num_days - 1, 1)]
        + recent_counts[F.shiftright(num_days, 1)]
    ) / 2
    long_run_mean = F.col("trips") / max(sum(map(_recency_weight, ages)), 1e-300)
    min_level = F.least(level, long_run_mean)
    variance = (
        np.pi / 2 * (min_level + 1) / num_days + (LEVEL_VOLATILITY * min_level) ** 2
    )
    odds_of_shift = F.exp(
        ((level - long_run_mean) ** 2 / variance - SHIFT_DEVIATIONS**2) / 2
    )
    return (
        history.withColumn("age", F.datediff(F.lit(start), "pickup_date"))
        .withColumn("weighted", F.col("count") * _recency_weight(F.col("age")))
        .groupBy("location_id")
        .agg(
            F.sum("weighted").alias("trips"),
            _counts_by("weekday(pickup_date)", 7, "weighted").alias("by_weekday"),
            _counts_by("weekday(pickup_date)", 7, "IF(age <= 7, count, 0)").alias(
                "last_week"
            ),
            F.sort_array(F.array_compact(F.array(*recent_count_exprs))).alias("latest"),
        )
        .withColumns({"level": level, "steadiness": 1 / (1 + odds_of_shift)})
        .drop("latest")
    )


def _generate_fleet_forecast(
    daily_trips: Mapping[date, float],
    weighted_trips: Mapping[date, float],
    horizon: Sequence[date],
) -> Column:
    """Generate one row per horizon date with the fleet's forecast and weighted weekday total."""
    weekday_totals = Counter()
    for day, trip_count in weighted_trips.items():
        weekday_totals[day.weekday()] += trip_count
    forecast_structs = (
        f"""struct(DATE '{day}' AS pickup_date, {forecast:.17e} AS fleet_forecast,
                   {weekday_totals[day.weekday()]:.17e} AS fleet_on_weekday)"""
        for day, forecast in zip(horizon, _project_fleet(daily_trips, horizon))
    )
    return F.expr(f"inline(array({', '.join(forecast_structs)}))")


def _project_fleet(
    daily_trips: Mapping[date, float], horizon: Sequence[date]
) -> np.ndarray:
    """Forecast fleet totals as a weekday baseline scaled by the recent level plus a damped trend.

    All three components are medians, so outliers such as storms or holidays are not extrapolated.
    """
    if not daily_trips:
        return np.zeros(len(horizon))
    past_days = np.array([day.toordinal() for day in sorted(daily_trips)])
    future_days = np.array([day.toordinal() for day in horizon])
    totals = np.array([daily_trips[day] for day in sorted(daily_trips)], float)
    totals_by_weekday = (totals[past_days % 7 == weekday] for weekday in range(7))
    weekday_medians = np.array(
        [np.median(values if len(values) else totals) for values in totals_by_weekday]
    )

    deseasonalized = totals / weekday_medians[past_days % 7]
    earlier, later = np.triu_indices(len(past_days), 1)
    slopes = (deseasonalized[later] - deseasonalized[earlier]) / (
        past_days[later] - past_days[earlier]
    )
    trend = (
        TREND_DAMPING
        * np.median([0, *slopes])
        * (future_days - past_days[-LEVEL_DAYS:].mean())
    )
    return weekday_medians[future_days % 7] * (
        np.median(deseasonalized[-LEVEL_DAYS:]) + trend
    ).clip(0)
