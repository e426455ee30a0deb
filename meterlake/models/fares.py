"""Fare analysis: tariff estimation, tariff change detection and outlier-trimmed mean fares."""

from __future__ import annotations

from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterlake.functions.numbers import as_id
from meterlake.layers.silver import read_landing_trips, read_reporting_trips
from meterlake.models.predictions import filter_ordinary_trips
from meterlake.operators.trimming import trim_outliers

STANDARD_TARIFF = 1
MAX_ORDINARY_FARE = 500

# Miles and minutes are treated as collinear when 1 - r^2 does not exceed this tolerance.
COLLINEARITY_TOLERANCE = 1e-12

# Variances up to this tolerance are floating-point noise and are treated as zero.
ZERO_VARIANCE_TOLERANCE = 1e-20

# Minimum week-over-week step for a tariff change, in percent and in standard errors.
MIN_TARIFF_STEP_PCT = 2.0
MIN_STEP_ERRORS = 3

_VARIABLES = ("miles", "minutes", "fare")
_PAIRS = tuple(combinations_with_replacement(_VARIABLES, 2))

# Sufficient statistics for a least-squares fit over a group of trips.
_MOMENTS = {
    "trips": "count(*)",
    **{f"mean_{name}": f"avg({name})" for name in _VARIABLES},
    **{
        f"{first}_{second}": f"covar_pop({first}, {second})" for first, second in _PAIRS
    },
}


def fit_tariffs(silver: DataFrame) -> DataFrame:
    """Fit the base fare, price per mile and price per minute by least squares for each file month.

    Uses only ordinary trips on the standard tariff. With two predictors the fit has a closed form
    in the covariances, so a single aggregation covers all months. The estimates are null where
    miles or minutes are constant or collinear.
    """
    moments = (
        _filter_metered_trips(silver)
        .groupBy("month")
        .agg(*(F.expr(f"{agg_expr} AS {name}") for name, agg_expr in _MOMENTS.items()))
    )
    residual_variance = "fare_fare - per_mile * miles_fare - per_minute * minutes_fare"
    return _with_tariff(moments).selectExpr(
        "month",
        "trips",
        "base_fare",
        "per_mile",
        "per_minute",
        f"sqrt(IF({residual_variance} < 0, 0, {residual_variance})) AS rmse",
    )


def index_fares(trips: DataFrame) -> DataFrame:
    """Compute a daily price index of metered fares and flag tariff changes.

    The mean fare varies with trip length and traffic. ``fare_index`` controls for both: it is the
    day's fares as a percentage of the fares predicted from its miles and minutes by a single tariff
    fitted to the whole year. ``step_pct`` compares the week starting on each day with the previous
    week. A day is flagged if its step is the largest within seven days and meets the threshold.
    ``is_tariff_change`` is null where either week is incomplete, or where the step's standard
    error, ``step_error_pct``, is too large to distinguish a change from noise.

    Trips are scanned once. The yearly fit is pooled from at most 366 rows of daily moments.
    """
    daily_moments = (
        _filter_metered_trips(trips)
        .groupBy("pickup_date")
        .agg(
            *(
                F.expr(f"{agg_expr} AS day_{name}")
                for name, agg_expr in _MOMENTS.items()
            )
        )
    )
    expected_fare = (
        "base_fare + per_mile * day_mean_miles + per_minute * day_mean_minutes"
    )
    residual_variance = """day_fare_fare + per_mile * (per_mile * day_miles_miles - 2 * day_miles_fare)
                     + per_minute * (per_minute * day_minutes_minutes - 2 * day_minutes_fare)
                     + 2 * per_mile * per_minute * day_miles_minutes"""
    daily_index = _with_tariff(_with_yearly_moments(daily_moments)).selectExpr(
        "pickup_date",
        "day_trips AS trips",
        f"try_divide(100 * day_mean_fare, {expected_fare}) AS fare_index",
        f"try_divide(10000 * ({residual_variance}), pow({expected_fare}, 2)) AS trip_variance",
    )
    year_window = Window.partitionBy(F.year("pickup_date")).orderBy(
        F.unix_date("pickup_date")
    )

    def compute_weekly_index(first_day: int, last_day: int) -> tuple[Column, Column]:
        """Return the week's fare index and its squared relative standard error."""
        window = year_window.rangeBetween(first_day, last_day)
        count = F.when(F.count("*").over(window) == 7, F.sum("trips").over(window))
        mean = F.sum(F.expr("trips * fare_index")).over(window) / count
        mean_sq = (
            F.sum(F.expr("trips * (trip_variance + pow(fare_index, 2))")).over(window)
            / count
        )
        return mean, F.abs(F.try_divide(mean_sq, mean**2) - 1) / (count - 1)

    (after, after_rse_sq), (before, before_rse_sq) = compute_weekly_index(
        0, 6
    ), compute_weekly_index(-7, -1)
    ratio = 100 * F.try_divide(after, before)
    steps = daily_index.withColumns(
        {
            "step_pct": ratio - 100,
            "step_error_pct": ratio * F.sqrt(after_rse_sq + before_rse_sq),
        }
    )
    abs_step = F.abs("step_pct")
    min_step = F.lit(MIN_TARIFF_STEP_PCT)
    is_conclusive = MIN_STEP_ERRORS * F.col("step_error_pct") <= F.greatest(
        abs_step, min_step
    )
    is_change = (abs_step >= min_step) & (
        abs_step == F.max(abs_step).over(year_window.rangeBetween(-7, 7))
    )
    return steps.withColumn("is_tariff_change", F.when(is_conclusive, is_change)).drop(
        "trip_variance"
    )


def trim_fares(trips: DataFrame) -> DataFrame:
    """Return the mean and maximum fare per pickup zone after iterative three-sigma clipping.

    One pass is not enough: a fare of 3,000 inflates the standard deviation and masks one of 300.
    """
    fares = trips.select(as_id("pickup_location_id"), "fare_amount")
    return trim_outliers(fares, "pickup_location_id", "fare_amount").selectExpr(
        "pickup_location_id",
        "value_count AS trips",
        "kept_count AS kept_trips",
        "passes AS rounds",
        "kept_mean AS trimmed_avg_fare",
        "kept_max AS max_kept_fare",
    )


def fare_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the tariff for each monthly file, for comparison with the official tariff."""
    return fit_tariffs(read_landing_trips(spark, data_dir))


def fare_outlier_trimming(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reporting year's mean fare per pickup zone, excluding meter-fault outliers."""
    return trim_fares(read_reporting_trips(spark, data_dir))


def daily_fare_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the reporting year's daily fare index to detect when the tariff changed."""
    return index_fares(read_reporting_trips(spark, data_dir))


def _filter_metered_trips(silver: DataFrame) -> DataFrame:
    return (
        filter_ordinary_trips(silver)
        .filter(
            f"RatecodeID = {STANDARD_TARIFF} AND fare_amount <= {MAX_ORDINARY_FARE}"
        )
        .withColumnsRenamed({"fare_amount": "fare", "trip_distance": "miles"})
    )


def _with_yearly_moments(daily_moments: DataFrame) -> DataFrame:
    """Add pooled yearly moments to each day, summing within-day and between-day covariance."""

    def pool_by_year(daily_expr: str) -> Column:
        over_year = "OVER (PARTITION BY year(pickup_date))"
        return F.expr(
            f"sum(day_trips * ({daily_expr})) {over_year} / sum(day_trips) {over_year}"
        )

    means = {f"mean_{name}": pool_by_year(f"day_mean_{name}") for name in _VARIABLES}
    covariances = {
        f"{x}_{y}": pool_by_year(
            f"day_{x}_{y} + (day_mean_{x} - mean_{x}) * (day_mean_{y} - mean_{y})"
        )
        for x, y in _PAIRS
    }
    return daily_moments.withColumns(means).withColumns(covariances)


def _with_tariff(moments: DataFrame) -> DataFrame:
    """Solve for ``per_mile``, ``per_minute`` and ``base_fare``; null without a unique solution."""
    determinant = "miles_miles * minutes_minutes - miles_minutes * miles_minutes"
    is_full_rank = f"""least(miles_miles, minutes_minutes) > {ZERO_VARIANCE_TOLERANCE}
                 AND {determinant} > {COLLINEARITY_TOLERANCE} * miles_miles * minutes_minutes"""
    per_mile = (
        "(miles_fare * minutes_minutes - minutes_fare * miles_minutes) / determinant"
    )
    per_minute = (
        "(minutes_fare * miles_miles - miles_fare * miles_minutes) / determinant"
    )
    base_fare = "mean_fare - per_mile * mean_miles - per_minute * mean_minutes"
    return (
        moments.selectExpr(
            "*", f"IF({is_full_rank}, {determinant}, NULL) AS determinant"
        )
        .selectExpr("*", f"{per_mile} AS per_mile", f"{per_minute} AS per_minute")
        .selectExpr("*", f"{base_fare} AS base_fare")
    )
