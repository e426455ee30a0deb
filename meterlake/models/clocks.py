"""Timestamp repair for trips recorded after a meter clock reset.

A reset meter dates a trip to 2001 or 2031, so the published mart's year filter drops its revenue.
The repair relies on two signals: files are written in roughly chronological order, so neighbouring
records indicate when a faulty one arrived; and the meter's time of day is usually still correct.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.functions.clock import (
    MAX_FILE_MONTH_OFFSET_DAYS,
    MID_FILE_MONTH,
    epoch_seconds,
    from_epoch_seconds,
    is_near_file_month,
    trip_seconds,
)
from meterlake.functions.money import exact_sum, rounded_total
from meterlake.functions.numbers import clamp
from meterlake.layers.bronze import to_bronze_batches
from meterlake.layers.silver import (
    ROUTE_COLUMNS,
    TIMESTAMP_COLUMNS,
    to_silver,
    filter_valid_trips,
    with_derived_columns,
)
from meterlake.operators.skew import broadcast_if_small
from meterlake.sources.deliveries import (
    DEFAULT_YEAR,
    LandingFile,
    read_landing_files,
    require_landing_files,
)
from meterlake.sources.schemas import union_all
from meterlake.sources.storage import checkpoint_dataframe

# Number of records on each side of a faulty record used to estimate its timestamps.
NEIGHBOURS = 4

# Fallback pace when no neighbour has one, and bounds on the estimated duration in seconds.
TYPICAL_SECONDS_PER_MILE = 300
MIN_ESTIMATE_SECONDS = 60
MAX_ESTIMATE_SECONDS = 3 * 3600

_POSITION_COLUMNS = ["part", "row_in_part"]


def read_trips_with_position(
    spark: SparkSession, landing_files: Sequence[LandingFile]
) -> DataFrame:
    """Read landing files as silver rows with a file path hash and row index, which stored tables omit."""
    position_exprs = (
        "xxhash64(_metadata.file_path) AS part",
        "_metadata.row_index AS row_in_part",
    )
    batches = to_bronze_batches(read_landing_files(spark, landing_files)).values()
    return to_silver(
        union_all(batch.selectExpr("*", *position_exprs) for batch in batches)
    )


def repair_clocks(
    trips: DataFrame, believable_days: int = MAX_FILE_MONTH_OFFSET_DAYS
) -> DataFrame:
    """Repair and return the rows from :func:`read_trips_with_position` with an out-of-range pickup.

    A pickup is out of range if it is more than ``believable_days`` from the middle of its file month.
    The original timestamps are kept in ``stamped_pickup`` and ``stamped_dropoff``, and validity is
    recomputed. ``evidence`` records the basis of the estimate:

    - 'dropoff': the dropoff is in range, so the pickup is the dropoff minus an estimated duration;
    - 'neighbours': both timestamps shift by whole days to best match the neighbouring records;
    - 'file_month': no neighbour is in range, so both shift to the middle of the file month.
    """
    faulty_trips = checkpoint_dataframe(
        trips.filter(~is_near_file_month("pickup_datetime", believable_days))
    )
    offset_days = F.coalesce(
        F.rint((F.col("arrival") - epoch_seconds("pickup_datetime")) / 86400).cast(
            "int"
        ),
        F.expr(f"datediff({MID_FILE_MONTH}, pickup_date)"),
    )
    offset = F.make_dt_interval(offset_days)
    pace = F.coalesce("pace", F.lit(TYPICAL_SECONDS_PER_MILE))
    duration = clamp(
        F.rint(F.col("trip_distance") * pace),
        MIN_ESTIMATE_SECONDS,
        MAX_ESTIMATE_SECONDS,
    )
    estimated_pickup = from_epoch_seconds(
        epoch_seconds("dropoff_datetime") - duration.cast("bigint")
    )
    dropoff_in_range = is_near_file_month("dropoff_datetime", believable_days)
    pickup, dropoff = map(F.col, TIMESTAMP_COLUMNS)
    return (
        faulty_trips.join(
            _compute_neighbour_medians(trips, faulty_trips, believable_days),
            _POSITION_COLUMNS,
            "left",
        )
        .withColumns(
            {
                "stamped_pickup": pickup,
                "stamped_dropoff": dropoff,
                "pickup_datetime": F.when(dropoff_in_range, estimated_pickup).otherwise(
                    pickup + offset
                ),
                "dropoff_datetime": F.when(dropoff_in_range, dropoff).otherwise(
                    dropoff + offset
                ),
                "evidence": F.when(dropoff_in_range, "dropoff")
                .when(F.isnotnull("arrival"), "neighbours")
                .otherwise("file_month"),
            }
        )
        .transform(with_derived_columns)
        .drop("arrival", "pace")
    )


def restate_revenue(
    trips: DataFrame,
    year: int = DEFAULT_YEAR,
    believable_days: int = MAX_FILE_MONTH_OFFSET_DAYS,
) -> DataFrame:
    """Aggregate daily trips and revenue for ``year``, both in total and for repaired trips only."""
    pickup_in_range = is_near_file_month("pickup_datetime", believable_days)
    unaffected_trips = trips.filter(F.coalesce(pickup_in_range, F.lit(True)))
    # Checkpointed below; otherwise the filter recomputes the repair for each rule that reads a timestamp.
    repaired_trips = repair_clocks(trips, believable_days)
    repaired_trips = repaired_trips.select(
        "pickup_date", "is_valid_trip", "total_amount"
    )
    all_trips = union_all(
        [
            unaffected_trips.withColumn("recovered", F.lit(False)),
            checkpoint_dataframe(repaired_trips).withColumn("recovered", F.lit(True)),
        ]
    )
    return (
        filter_valid_trips(all_trips, year)
        .withColumn("recovered_amount", F.expr("IF(recovered, total_amount, 0)"))
        .groupBy("pickup_date")
        .agg(
            F.count("*").alias("total_trips"),
            F.count_if("recovered").alias("recovered_trips"),
            *exact_sum("total_amount"),
            *exact_sum("recovered_amount"),
        )
        .select(
            "pickup_date",
            "total_trips",
            rounded_total("total_amount").alias("total_revenue"),
            "recovered_trips",
            rounded_total("recovered_amount").alias("recovered_revenue"),
        )
    )


def clock_reset_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips dated to the wrong year by a clock reset, with their estimated timestamps."""
    repaired_trips = repair_clocks(
        read_trips_with_position(spark, require_landing_files(spark, data_dir))
    )
    trip_columns = (
        "month",
        "VendorID",
        *ROUTE_COLUMNS,
        "total_amount",
        "stamped_pickup",
        "stamped_dropoff",
    )
    return repaired_trips.select(
        *trip_columns, *TIMESTAMP_COLUMNS, "pickup_date", "is_valid_trip", "evidence"
    )


def clock_repaired_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue with clock-reset trips attributed to their corrected dates."""
    return restate_revenue(
        read_trips_with_position(spark, require_landing_files(spark, data_dir))
    )


def _compute_neighbour_medians(
    trips: DataFrame, faulty_trips: DataFrame, believable_days: int
) -> DataFrame:
    """Compute the median pickup time (``arrival``) and ``pace`` of each faulty record's neighbours.

    The join key is the file position, which is unique, so there are no hot keys.
    """
    neighbour_positions = faulty_trips.selectExpr(
        "part",
        "row_in_part AS faulty_row",
        f"explode(sequence(row_in_part - {NEIGHBOURS}, row_in_part + {NEIGHBOURS})) AS row_in_part",
    )
    in_range_trips = trips.filter(
        is_near_file_month("pickup_datetime", believable_days)
    ).select(
        *_POSITION_COLUMNS,
        epoch_seconds("pickup_datetime").alias("arrival"),
        F.when(
            F.col("is_valid_trip"), F.try_divide(trip_seconds(), "trip_distance")
        ).alias("pace"),
    )
    return (
        in_range_trips.join(
            broadcast_if_small(
                neighbour_positions, faulty_trips.count() * (2 * NEIGHBOURS + 1)
            ),
            _POSITION_COLUMNS,
        )
        .groupBy("part", F.col("faulty_row").alias("row_in_part"))
        .agg(F.median("arrival").alias("arrival"), F.median("pace").alias("pace"))
    )
