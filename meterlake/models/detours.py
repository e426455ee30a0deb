"""Detour detection: trips whose distance far exceeds the baseline for their route."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.functions.numbers import as_id, is_finite
from meterlake.layers.silver import ROUTE_COLUMNS, read_reporting_trips
from meterlake.models.predictions import filter_ordinary_trips
from meterlake.operators.medians import compute_middle_values
from meterlake.operators.skew import broadcast_if_small
from meterlake.sources.storage import checkpoint_dataframe

# Minimum sample size: with one or two trips, the median is determined by the trips being scored.
MIN_ROUTE_TRIPS = 3

# Detour threshold, in robust standard deviations above the route's median log distance.
DETOUR_DEVIATIONS = 4

# Shrinkage prior: at this trip count, the route and fleet-wide spreads have equal weight.
PRIOR_TRIPS = 20

# Lower bound on the relative spread, applied even when all distances are identical.
MIN_SPREAD = 0.05

# Converts median absolute deviation (MAD) to standard deviation for a normal distribution.
_NORMAL_SCALE = 1.4826


def compute_route_baselines(trips: DataFrame) -> DataFrame:
    """Compute ``route_trips``, median ``usual_miles`` and ``spread`` from each route's ordinary trips.

    The spread is a robust standard deviation of log distance that includes the uncertainty of the
    median. It is null for routes with too few trips. Both medians use values quantised to integers
    (hundredths of a mile and thousandths of a log unit), so each takes a single scan.
    """
    distance_hundredths = F.greatest(F.rint(100 * F.col("trip_distance")), F.lit(1.0))
    distances = filter_ordinary_trips(trips).select(
        *ROUTE_COLUMNS, distance_hundredths.alias("hundredths")
    )
    median = (F.col("lower_middle") + F.col("upper_middle")) / 2
    trip_count = F.col("route_trips")
    route_medians = checkpoint_dataframe(
        compute_middle_values(distances, ROUTE_COLUMNS, "hundredths").select(
            *ROUTE_COLUMNS,
            F.col("value_count").alias("route_trips"),
            median.alias("usual"),
        )
    )
    # Deviations from the sample median are biased low; the n / (n - 1) factor corrects for this.
    abs_deviation = (
        1000
        * F.abs(F.log(F.col("hundredths") / F.col("usual")))
        * trip_count
        / (trip_count - 1)
    )
    deviations = (
        distances.join(
            broadcast_if_small(route_medians, route_medians.count()),
            list(ROUTE_COLUMNS),
        )
        .filter(trip_count >= MIN_ROUTE_TRIPS)
        .select(
            *ROUTE_COLUMNS, F.lit(0).alias("fleet"), F.rint(abs_deviation).alias("gap")
        )
    )
    fleet_mad = (
        compute_middle_values(deviations, ["fleet"], "gap")
        .agg(F.max(median))
        .first()[0]
        or 0.0
    )
    pooled_squared_mad = (
        trip_count * F.col("gap") ** 2 + PRIOR_TRIPS * fleet_mad**2
    ) / (trip_count + PRIOR_TRIPS)
    robust_stddev = F.greatest(
        _NORMAL_SCALE * F.sqrt(pooled_squared_mad) / 1000, F.lit(MIN_SPREAD)
    )
    spread = F.when(
        F.isnotnull("gap"), robust_stddev * F.sqrt(1 + F.pi() / 2 / trip_count)
    )
    route_mads = compute_middle_values(deviations, ROUTE_COLUMNS, "gap").select(
        *ROUTE_COLUMNS, median.alias("gap")
    )
    return route_medians.join(route_mads, list(ROUTE_COLUMNS), "left").select(
        *ROUTE_COLUMNS,
        trip_count,
        (F.col("usual") / 100).alias("usual_miles"),
        spread.alias("spread"),
    )


def find_detours(trips: DataFrame) -> DataFrame:
    """Return trips whose distance is a high outlier relative to :func:`compute_route_baselines`.

    A detour's fare is consistent with its distance, so row-level validation cannot detect it.
    ``excess_fare`` is the portion of the fare attributable to the extra miles. Trips with no
    baseline or no finite distance cannot be evaluated and are also returned, with ``verdict``
    set to 'not_judged' instead of 'detour'.
    """
    baselines = checkpoint_dataframe(compute_route_baselines(trips))
    miles = F.col("trip_distance")
    median_miles = F.col("usual_miles")
    is_detour = F.when(
        is_finite("trip_distance"),
        miles > median_miles * F.exp(DETOUR_DEVIATIONS * F.col("spread")),
    )
    return (
        trips.join(
            broadcast_if_small(baselines, baselines.count()),
            list(ROUTE_COLUMNS),
            "left",
        )
        .filter(F.coalesce(is_detour, F.lit(True)))
        .select(
            as_id("VendorID", "vendor_id"),
            "pickup_datetime",
            *map(as_id, ROUTE_COLUMNS),
            F.when(is_detour, "detour").otherwise("not_judged").alias("verdict"),
            F.zeroifnull("route_trips").alias("route_trips"),
            "usual_miles",
            "trip_distance",
            "fare_amount",
            F.when(is_detour, F.col("fare_amount") * (1 - median_miles / miles)).alias(
                "excess_fare"
            ),
        )
    )


def route_detours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find detours in the reporting year to flag potential overcharging."""
    return find_detours(read_reporting_trips(spark, data_dir))
