"""PageRank and shortest paths over directed edges from ``origin`` to ``destination``.

Node IDs must be non-null integers. Both operators read ``edges`` several times.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.operators.skew import broadcast_if_small
from meterlake.sources.schemas import create_single_row_df
from meterlake.sources.storage import checkpoint_dataframe

DAMPING = 0.85
TOLERANCE = 1e-12

# Number of PageRank iterations per plan before truncating lineage and checking convergence.
STEPS_PER_CHECKPOINT = 10


def page_rank(
    edges: DataFrame, damping: float = DAMPING, tolerance: float = TOLERANCE
) -> DataFrame:
    """Compute the weighted PageRank ``score`` of each ``node`` by power iteration.

    With probability ``damping`` the random walk follows an edge chosen by its positive ``weight``;
    otherwise, and always from a dangling node, it teleports to a random node. Each iteration is a
    join and a sum. Iteration stops when the L1 change in scores is below ``tolerance``.
    """
    nodes = checkpoint_dataframe(
        edges.selectExpr(
            "stack(2, origin, double(weight), destination, 0D) AS (node, weight)"
        )
        .groupBy("node")
        .agg(F.sum("weight").alias("leaving"))
    )
    node_count = max(nodes.count(), 1)
    transitions = checkpoint_dataframe(
        _build_transitions(edges, nodes, node_count, damping)
    )
    transitions = broadcast_if_small(transitions, transitions.count())

    def propagate_scores(scores: DataFrame) -> DataFrame:
        return (
            scores.join(transitions, F.expr("node <=> origin"))
            .groupBy(F.expr("destination AS node"))
            .agg(F.expr("sum(score * chance) AS score"))
        )

    scores = nodes.select("node", F.lit(1 / node_count).alias("score"))
    while True:
        for _ in range(STEPS_PER_CHECKPOINT):
            scores = propagate_scores(scores)
        previous_scores = checkpoint_dataframe(scores)
        scores = checkpoint_dataframe(propagate_scores(previous_scores))
        if _l1_distance(previous_scores, scores) < tolerance:
            break
    scores = scores.filter("node IS NOT NULL")
    return scores.withColumn("score", F.col("score") / _sum_column(scores, "score"))


def find_shortest_paths(edges: DataFrame) -> DataFrame:
    """Return the minimum ``cost`` and its hop count, ``links``, between distinct connected nodes.

    Costs must be non-negative integers. Uses Bellman-Ford: iteration *k* finds the cheapest paths
    of at most *k* edges, so the last iteration that lowers a cost gives its minimum hop count. Each
    iteration is one join of the edges with only the paths improved by the previous iteration.
    """
    next_edges = edges.selectExpr(
        "origin AS destination", "destination AS further", "cost AS extra"
    )
    next_edges = broadcast_if_small(next_edges, edges.count())
    shortest_paths = edges.selectExpr("origin", "destination", "cost", "1 AS links")
    for hops in itertools.count(1):
        frontier = shortest_paths.filter(f"links = {hops}")
        if frontier.isEmpty():
            break
        extended_paths = (
            frontier.join(next_edges, "destination")
            .groupBy("origin", "further")
            .agg(F.min(F.col("cost") + F.col("extra")), F.lit(hops + 1))
        )
        shortest_paths = checkpoint_dataframe(
            shortest_paths.union(extended_paths)
            .filter("origin <> destination")
            .groupBy("origin", "destination")
            .agg(F.min(F.struct("cost", "links")).alias("best"))
            .select("origin", "destination", "best.*")
        )
    return shortest_paths


def _build_transitions(
    edges: DataFrame, nodes: DataFrame, node_count: int, damping: float
) -> DataFrame:
    """Build the random walk's transitions, with their probabilities in ``chance``.

    Teleports pass through a virtual node with a null ID, so they need two rows per node instead of
    one per pair. Dropping that node does not change the other nodes' relative scores. Its self-loop
    prevents oscillation in graphs of mostly dangling nodes.
    """
    edge_transitions = edges.join(nodes, F.col("origin") == F.col("node")).select(
        "origin",
        "destination",
        (damping * F.col("weight") / F.col("leaving")).alias("chance"),
    )
    virtual_node = F.lit(None).cast("bigint")
    to_virtual = nodes.select(
        "node", virtual_node, F.when(F.col("leaving") > 0, 1 - damping).otherwise(1.0)
    )
    from_virtual = nodes.select(virtual_node, "node", F.lit(damping / node_count))
    self_loop = create_single_row_df(edges.sparkSession).select(
        virtual_node, virtual_node, F.lit(1 - damping)
    )
    return edge_transitions.union(to_virtual).union(from_virtual).union(self_loop)


def _sum_column(df: DataFrame, column: str) -> float | None:
    return df.agg(F.sum(column)).first()[0]


def _l1_distance(before: DataFrame, after: DataFrame) -> float:
    signed_scores = after.union(before.select("node", -F.col("score")))
    return (
        _sum_column(
            signed_scores.groupBy("node").agg(F.abs(F.sum("score")).alias("moved")),
            "moved",
        )
        or 0.0
    )
