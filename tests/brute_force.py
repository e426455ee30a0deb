"""Naive reference implementations of the iterative algorithms, used to verify Spark results."""

from __future__ import annotations

import heapq
import statistics
from collections import defaultdict
from collections.abc import Iterable

import numpy as np


def group_by_key(rows: Iterable[tuple]) -> dict[tuple, list]:
    """Group the last value of each row, using the preceding values as the key."""
    groups = defaultdict(list)
    for *key, value in rows:
        groups[tuple(key)].append(value)
    return groups


def compute_trimmed_stats(values: list[float]) -> tuple[int, int, int, float, float]:
    """Iteratively remove three-sigma outliers and summarize the result.

    Return the initial count, final count, number of passes that removed values, and final mean and max.
    """
    remaining, passes = values, 0
    while len(remaining) > 1:
        mean, max_deviation = (
            statistics.fmean(remaining),
            3 * statistics.stdev(remaining) + 1e-6,
        )
        inliers = [value for value in remaining if abs(value - mean) <= max_deviation]
        if len(inliers) == len(remaining):
            break
        remaining, passes = inliers, passes + 1
    return (
        len(values),
        len(remaining),
        passes,
        statistics.fmean(remaining),
        max(remaining),
    )


def compute_pagerank(edges: list[tuple[int, int, int]]) -> dict[int, float]:
    """Compute PageRank by solving its linear system directly."""
    nodes = sorted({node for edge in edges for node in edge[:2]})
    if not nodes:
        return {}
    transitions = np.zeros((len(nodes), len(nodes)))
    for origin, destination, weight in edges:
        transitions[nodes.index(origin), nodes.index(destination)] += weight
    transitions[transitions.sum(axis=1) == 0] = 1
    transitions /= transitions.sum(axis=1, keepdims=True)
    teleport = np.full(len(nodes), 0.15 / len(nodes))
    return dict(
        zip(nodes, np.linalg.solve(np.eye(len(nodes)) - 0.85 * transitions.T, teleport))
    )


def compute_shortest_paths(
    edges: list[tuple[int, int, int]],
) -> list[tuple[int, int, int, int]]:
    """Return (origin, destination, cost, hops) for all-pairs shortest paths, using Dijkstra's algorithm."""
    adjacency = group_by_key(
        (origin, (destination, cost)) for origin, destination, cost in edges
    )
    paths = []
    for (start,) in list(adjacency):
        settled, heap = {}, [(0, 0, start)]
        while heap:
            cost, hops, node = heapq.heappop(heap)
            if node not in settled:
                settled[node] = cost, hops
                for destination, edge_cost in adjacency[(node,)]:
                    heapq.heappush(heap, (cost + edge_cost, hops + 1, destination))
        paths += [
            (start, node, *best) for node, best in settled.items() if node != start
        ]
    return paths
