"""Cross-polytope hashing with multiprobe (Andoni et al., "Practical and Optimal LSH", 2015).

A unit vector is rotated pseudo-randomly and hashed to the nearest signed axis. Nearby vectors tend
to hash to the same axis, and the next-nearest axes determine which other buckets a query probes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

HADAMARD_PASSES = 3


class CrossPolytopeHasher:
    """Hash functions for ``tables`` independent tables of ``2 ** bits`` buckets each."""

    def __init__(self, sample: np.ndarray, tables: int, bits: int, seed: int) -> None:
        """Fit the centre and scale to ``sample``, a matrix with one representative vector per row."""
        self.tables, self.buckets = tables, 1 << bits
        self._centre = np.median(sample, axis=0)
        self._radius = (
            float(np.median(np.linalg.norm(sample - self._centre, axis=1))) or 1.0
        )
        self._width = 1 << sample.shape[1].bit_length()
        # Use as many full polytopes as fit, plus a lower-dimensional one for the remaining bits.
        num_full_polytopes, remaining_bits = divmod(bits, self._width.bit_length())
        self._axes = [self._width] * num_full_polytopes + (
            [1 << (remaining_bits - 1)] if remaining_bits else []
        )
        shape = (tables, len(self._axes), HADAMARD_PASSES, self._width, 1)
        self._signs = np.random.default_rng(seed).choice(np.float32([-1, 1]), shape)

    def probes(self, vectors: np.ndarray, num_probes: int) -> np.ndarray:
        """Return the top ``num_probes`` buckets per vector and table, the vector's own bucket first.

        Bucket ids are unique across tables. The result has shape (vectors, tables, probes).
        """
        points = self._on_sphere(vectors)
        buckets_per_table = []
        for table in range(self.tables):
            buckets = np.full((len(vectors), 1), table)
            costs = np.zeros((len(vectors), 1))
            for scores in self._closeness(points, table):
                vertices, gaps = _smallest_k(
                    scores.max(axis=1, keepdims=True) - scores, num_probes
                )
                candidate_buckets = (
                    buckets[:, :, None] * scores.shape[1] + vertices[:, None, :]
                )
                candidate_costs = costs[:, :, None] + gaps[:, None, :] ** 2
                best_indices, costs = _smallest_k(
                    candidate_costs.reshape(len(vectors), -1), num_probes
                )
                buckets = np.take_along_axis(
                    candidate_buckets.reshape(len(vectors), -1), best_indices, axis=1
                )
            buckets_per_table.append(buckets)
        return np.stack(buckets_per_table, axis=1)

    def _on_sphere(self, vectors: np.ndarray) -> np.ndarray:
        """Map vectors to unit vectors, one per column, by inverse stereographic projection.

        Unlike L2 normalisation, this distinguishes vectors that differ only in magnitude, so small
        angles correspond to small Euclidean distances.
        """
        scaled = (vectors - self._centre) / self._radius
        projection_factor = 2 / (1 + np.einsum("ij,ij->i", scaled, scaled))
        points = np.zeros((self._width, len(vectors)), np.float32)
        points[: scaled.shape[1]] = scaled.T * projection_factor
        points[scaled.shape[1]] = 1 - projection_factor
        return points

    def _closeness(self, points: np.ndarray, table: int) -> Iterator[np.ndarray]:
        """Yield the inner products of the points with the vertices of each polytope in a table."""
        for num_axes, signs_per_pass in zip(self._axes, self._signs[table]):
            rotated = points
            for signs in signs_per_pass:
                rotated = hadamard(rotated * signs)
            yield np.vstack([rotated[:num_axes], -rotated[:num_axes]]).T


def hadamard(columns: np.ndarray) -> np.ndarray:
    """Compute the orthonormal Walsh-Hadamard transform of each column in O(n log n) time."""
    dim = len(columns)
    result = columns.copy()
    stride = 1
    while stride < dim:
        pairs = result.reshape(dim // (2 * stride), 2, -1)
        difference = pairs[:, 0] - pairs[:, 1]
        pairs[:, 0] += pairs[:, 1]
        pairs[:, 1] = difference
        stride *= 2
    return result / dim**0.5


def _smallest_k(costs: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and values of the ``k`` smallest costs in each row, in ascending order."""
    if k == 1:
        indices = costs.argmin(axis=1, keepdims=True)
    else:
        indices = np.argsort(costs, axis=1, kind="stable")[:, :k]
    return indices, np.take_along_axis(costs, indices, axis=1)
