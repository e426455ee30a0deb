"""Graph analysis of taxi zones: PageRank over passenger flows and shortest travel times."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.functions.clock import trip_seconds
from meterlake.functions.numbers import as_id
from meterlake.layers.silver import read_reporting_trips
from meterlake.operators.graphs import find_shortest_paths, page_rank
from meterlake.operators.medians import compute_middle_values
from meterlake.sources.storage import checkpoint_dataframe
from meterlake.sources.zones import read_zones

# With fewer trips than this, one faulty meter could determine an edge's median.
MIN_LINK_TRIPS = 3

_ENDPOINT_COLUMNS = ["origin", "destination"]


def rank_zones(trips: DataFrame) -> DataFrame:
    """Return each zone's pickups, dropoffs and PageRank ``score`` over observed passenger flows.

    The score is the long-run share of stops in a zone for a cab that repeatedly takes a random
    trip from its current zone and occasionally moves to a random zone.
    """
    flows = checkpoint_dataframe(
        _trips_to_edges(trips)
        .groupBy(*_ENDPOINT_COLUMNS)
        .agg(F.count("*").alias("weight"))
    )
    unpivot_expr = "stack(2, origin, weight, 0L, destination, 0L, weight) AS (node, pickups, dropoffs)"
    traffic = (
        flows.selectExpr(unpivot_expr)
        .groupBy("node")
        .agg(F.sum("pickups").alias("pickups"), F.sum("dropoffs").alias("dropoffs"))
    )
    return traffic.join(page_rank(flows), "node").withColumnRenamed(
        "node", "location_id"
    )


def travel_times(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return the shortest travel time between each connected pair of zones in ``zones``.

    An edge's cost is the lower median of its trip durations in seconds. Multi-hop paths cover pairs
    with too few direct trips and can be faster than the direct edge, whose cost is also returned.
    """
    interzone_trips = _trips_to_edges(trips).filter("origin <> destination")
    edges = compute_middle_values(interzone_trips, _ENDPOINT_COLUMNS, "seconds").filter(
        f"value_count >= {MIN_LINK_TRIPS}"
    )
    for endpoint in _ENDPOINT_COLUMNS:
        edges = edges.join(
            zones.selectExpr(f"location_id AS {endpoint}"), endpoint, "left_semi"
        )
    edges = checkpoint_dataframe(
        edges.selectExpr(*_ENDPOINT_COLUMNS, "bigint(lower_middle) AS cost")
    )
    return (
        find_shortest_paths(edges)
        .join(
            edges.withColumnRenamed("cost", "direct_seconds"), _ENDPOINT_COLUMNS, "left"
        )
        .selectExpr(
            "origin AS from_location_id",
            "destination AS to_location_id",
            "cost AS travel_seconds",
            "links",
            "direct_seconds",
        )
    )


def zone_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score zones by PageRank over the reporting year's passenger flows."""
    return rank_zones(read_reporting_trips(spark, data_dir))


def zone_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate zone-to-zone travel times, including for pairs with few direct trips."""
    return travel_times(
        read_reporting_trips(spark, data_dir), read_zones(spark, data_dir)
    )


def _trips_to_edges(trips: DataFrame) -> DataFrame:
    return trips.select(
        as_id("pickup_location_id", "origin"),
        as_id("dropoff_location_id", "destination"),
        trip_seconds().alias("seconds"),
    )
