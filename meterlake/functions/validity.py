"""Trip validation rules shared across jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maps each rule name to the predicate a valid silver trip must satisfy, in reporting order.
# A null fails every rule that references it. NaN passes, because Spark orders it above all numbers.
RULES = {
    "pickup_present": "pickup_datetime IS NOT NULL",
    "dropoff_present": "dropoff_datetime IS NOT NULL",
    "dropoff_after_pickup": "dropoff_datetime > pickup_datetime",
    "distance_non_negative": "trip_distance >= 0",
    "fare_non_negative": "fare_amount >= 0",
    "total_non_negative": "total_amount >= 0",
    "passengers_non_negative": "passenger_count >= 0",
    "pickup_location_present": "pickup_location_id IS NOT NULL",
    "dropoff_location_present": "dropoff_location_id IS NOT NULL",
}


def is_valid_trip(ignoring: str | None = None) -> Column:
    """Check if the trip passes every rule except ``ignoring``, if given. Never returns null.

    Filter on this instead of the raw predicates. Those would be pushed down to Parquet, whose
    statistics exclude NaN, so a row group of negative and NaN fares would be skipped entirely.
    """
    predicates = (rule for name, rule in RULES.items() if name != ignoring)
    return F.expr(f"IF({' AND '.join(predicates)}, true, false)")


def failure_bitmask() -> Column:
    """Return a bitmask in which bit *i* is set if the *i*-th rule failed."""
    bit_exprs = (
        f"IF({rule}, 0, {1 << position})"
        for position, rule in enumerate(RULES.values())
    )
    return F.expr(" + ".join(bit_exprs))


def failed_rules() -> Column:
    """Return the comma-separated names of the failed rules, or an empty string for a valid trip."""
    name_exprs = (f"IF({rule}, NULL, '{name}')" for name, rule in RULES.items())
    return F.expr(f"concat_ws(',', {', '.join(name_exprs)})")
