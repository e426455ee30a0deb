"""Anomaly scoring for trips using robust z-scores within peer groups.

Fixed thresholds cannot express that 40 dollars is too much for one mile but normal for twelve. Each
feature is instead scored by its distance from the peer group median, scaled by the normalised
interquartile range (IQR). Quartiles are robust to outliers, so the baselines can be fitted without
removing anomalies first.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.functions.clock import MID_FILE_MONTH
from meterlake.functions.numbers import is_finite
from meterlake.layers.gold import PAYMENT_TYPE_CARD
from meterlake.layers.silver import (
    ROUTE_COLUMNS,
    TIMESTAMP_COLUMNS,
    read_landing_trips,
    filter_valid_trips,
)

ANOMALY_THRESHOLD = 6.0

# Deviation assigned to NaN and infinite values, which have no finite distance from the baseline.
NON_FINITE_DEVIATION = 100.0

# Shrinkage prior: at this trip count, the peer group and global baselines have equal weight.
PRIOR_TRIPS = 3

# Interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349

# Histogram buckets are roughly uniform for this many steps from zero, then widen with the value.
_EVEN_STEPS = 1000


@dataclass(frozen=True)
class AnomalyFeature:
    """A trip feature and its peer group, both defined as SQL expressions over silver.

    ``peers`` is a zero-based group index. Its cardinality is always under 200, which bounds the
    model size. ``least_spread`` floors the spread so tiny deviations from a flat fare are not flagged.
    """

    value: str
    peers: str
    least_spread: float

    @property
    def step(self) -> float:
        """Bucket width of the histograms used to estimate quartiles."""
        return self.least_spread / 10


_TARIFF = "IF(RatecodeID IN (1, 2, 3, 4, 5), int(RatecodeID), 0)"
_DISTANCE_BAND = (
    "nvl2(trip_distance, int(least(greatest(5 * asinh(trip_distance), 0), 30)), 31)"
)
_PAID_BY_CARD = f"int(payment_type <=> {PAYMENT_TYPE_CARD})"
_DAYS_FROM_MID_MONTH = f"datediff(pickup_date, {MID_FILE_MONTH})"

# Billable service in mile equivalents: base charge, distance, and time at five minutes per mile.
_SERVICE = "1 + abs(trip_distance) + abs(trip_duration_minutes) / 5"
_PACE = "asinh(5 * trip_distance) - asinh(trip_duration_minutes)"

# asinh is a log-like transform that accepts zero and negative values. A recurring fault can dominate
# a peer group and become its baseline, so price and speed use fleet-wide baselines.
ANOMALY_FEATURES = {
    "distance": AnomalyFeature("asinh(trip_distance)", _TARIFF, least_spread=0.3),
    "duration": AnomalyFeature(
        "asinh(trip_duration_minutes)", _DISTANCE_BAND, least_spread=0.2
    ),
    "fare": AnomalyFeature(
        "asinh(fare_amount)", f"6 * {_DISTANCE_BAND} + {_TARIFF}", least_spread=0.15
    ),
    "price": AnomalyFeature(
        f"asinh(fare_amount / ({_SERVICE}))", "0", least_spread=0.2
    ),
    "speed": AnomalyFeature(_PACE, "0", least_spread=0.5),
    "tip": AnomalyFeature(
        "tip_amount / (abs(fare_amount) + 5)", _PAID_BY_CARD, least_spread=0.1
    ),
    "surcharges": AnomalyFeature(
        "total_amount - fare_amount - tip_amount", _TARIFF, least_spread=4.0
    ),
    "date": AnomalyFeature(
        f"asinh({_DAYS_FROM_MID_MONTH} / 15)", "0", least_spread=0.5
    ),
}

# Feature name -> peer group -> (median, spread). The None group holds the global baseline.
Baselines = dict[str, dict[int | None, tuple[float, float]]]


def fit_baselines(silver: DataFrame) -> Baselines:
    """Fit baselines for every feature from histograms built in one pass over the valid trips.

    Smaller peer groups are shrunk more strongly towards the global baseline.
    """
    feature_structs_sql = ", ".join(
        f"""struct({feature_index} AS aspect, {feature.peers} AS peers,
                   rint({_EVEN_STEPS} * asinh(({feature.value}) / {feature.step * _EVEN_STEPS}))
                   AS step)"""
        for feature_index, feature in enumerate(ANOMALY_FEATURES.values())
    )
    group_stats = (
        filter_valid_trips(silver)
        .selectExpr(f"inline(array({feature_structs_sql}))")
        .filter(is_finite("step"))
        .groupBy("aspect", "peers", "step")
        .count()
        .withColumn("peers", F.explode(F.array("peers", F.lit(None))))
        .groupBy("aspect", "peers")
        .agg(F.percentile("step", [0.25, 0.5, 0.75], F.col("count")), F.sum("count"))
        .collect()
    )
    baselines: Baselines = {name: {} for name in ANOMALY_FEATURES}
    for feature_index, peer_group, quartile_buckets, trip_count in sorted(
        group_stats, key=lambda row: row.peers is not None
    ):
        name, feature = list(ANOMALY_FEATURES.items())[feature_index]
        q1, median, q3 = (
            np.sinh(np.divide(quartile_buckets, _EVEN_STEPS))
            * _EVEN_STEPS
            * feature.step
        )
        group_baseline = median, max((q3 - q1) / _NORMAL_IQR, feature.least_spread)
        estimates = group_baseline, baselines[name].get(None, group_baseline)
        baselines[name][peer_group] = tuple(
            np.average(estimates, axis=0, weights=(trip_count, PRIOR_TRIPS))
        )
    return baselines


def score_trips(silver: DataFrame, baselines: Baselines) -> DataFrame:
    """Add ``anomaly_score``, ``strangest_aspect`` and ``is_anomaly`` to every trip, valid or not.

    The score is the L2 norm of the feature deviations, so one extreme deviation or several moderate
    ones raise it. Nulls are ignored, and all three columns are null if no feature can be scored.
    Scoring requires no shuffle and also works on streaming DataFrames.
    """
    deviations = {
        f"_{name}": _deviation_sql(feature, baselines[name])
        for name, feature in ANOMALY_FEATURES.items()
    }
    top_feature_cases = " ".join(
        f"WHEN _{name} THEN '{name}'" for name in ANOMALY_FEATURES
    )
    # Divide by the largest deviation before squaring to avoid overflow.
    sum_of_squares = " + ".join(
        f"nvl(pow({name} / _largest, 2), 0)" for name in deviations
    )
    finite_deviations = {
        name: F.expr(f"IF({name} >= double('inf'), {NON_FINITE_DEVIATION}D, {name})")
        for name in deviations
    }
    aliased_deviations = ", ".join(
        f"{sql} AS {name}" for name, sql in deviations.items()
    )
    # A generator stops the optimiser from inlining every deviation into each filter on the score.
    return (
        silver.selectExpr("*", f"inline(array(struct({aliased_deviations})))")
        .withColumns(finite_deviations)
        .selectExpr("*", f"greatest({', '.join(deviations)}) AS _largest")
        .selectExpr(
            f"* EXCEPT (_largest, {', '.join(deviations)})",
            f"IF(_largest = 0, 0, _largest * sqrt({sum_of_squares})) AS anomaly_score",
            f"CASE _largest WHEN 0 THEN NULL {top_feature_cases} END AS strangest_aspect",
        )
        .withColumn("is_anomaly", F.col("anomaly_score") > ANOMALY_THRESHOLD)
    )


def trip_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each landed trip against its peer group to detect faults that validation rules miss."""
    silver = read_landing_trips(spark, data_dir)
    trip_columns = (
        "trip_distance",
        "fare_amount",
        "tip_amount",
        "total_amount",
        "is_valid_trip",
    )
    score_columns = ("anomaly_score", "strangest_aspect", "is_anomaly")
    scored = score_trips(silver, fit_baselines(silver))
    return scored.select(
        "month",
        "VendorID",
        *TIMESTAMP_COLUMNS,
        *ROUTE_COLUMNS,
        *trip_columns,
        *score_columns,
    )


def _deviation_sql(
    feature: AnomalyFeature, baselines: dict[int | None, tuple[float, float]]
) -> str:
    if not baselines:
        return "double(NULL)"

    def build_lookup_sql(stat_index: int) -> str:
        groups = range(max(group or 0 for group in baselines) + 1)
        literals = (
            f"{baselines.get(group, baselines[None])[stat_index]:.17e}"
            for group in groups
        )
        return f"nvl(get(array({', '.join(literals)}), {feature.peers}), {baselines[None][stat_index]:.17e})"

    return f"abs({feature.value} - {build_lookup_sql(0)}) / {build_lookup_sql(1)}"
