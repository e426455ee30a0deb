"""Test LSH nearest neighbour search against brute force."""

import numpy as np
import pyarrow as pa

from meterlake.llm.cross_polytope import CrossPolytopeHasher, hadamard
from meterlake.llm.neighbours import nearest_neighbours


def run_neighbour_search(spark, matrix, query_stride, **options):
    table = pa.table({"vec_id": np.arange(len(matrix)), "embedding": list(matrix)})
    vectors = spark.createDataFrame(table).repartition(3)
    result = nearest_neighbours(
        vectors.filter(f"vec_id % {query_stride} = 0"), vectors, **options
    )
    rows = np.array(sorted(result.collect())).reshape(-1, 10, 4)
    assert (rows[:, :, 1] == np.arange(1, 11)).all()
    assert (rows[:, 0, 0] == np.arange(0, len(matrix), query_stride)).all()
    return rows[:, :, 2].astype(int), rows[:, :, 3]


def compute_distances(matrix, query_stride):
    vectors = matrix.astype(float)
    distances = np.array(
        [np.linalg.norm(vectors - query, axis=1) for query in vectors[::query_stride]]
    )
    distances[np.arange(len(distances)), np.arange(0, len(matrix), query_stride)] = (
        np.inf
    )
    return distances


def test_fast_transform_matches_hadamard_matrix():
    expected = (
        np.array([[(-1) ** (i & j).bit_count() for j in range(16)] for i in range(16)])
        / 4
    )
    assert np.allclose(hadamard(np.eye(16)), expected)


def test_probes_start_at_primary_bucket_and_visit_every_bucket_once():
    vectors = np.random.default_rng(0).normal(size=(50, 5))
    hasher = CrossPolytopeHasher(vectors, tables=2, bits=6, seed=0)
    probes = hasher.probes(vectors, 64)
    assert (probes[:, :, :1] == hasher.probes(vectors, 1)).all()
    assert (np.sort(probes.reshape(50, -1)) == np.arange(128)).all()


def test_recall_generalizes_beyond_tuning_sample_for_unnormalized_vectors(spark):
    rng = np.random.default_rng(7)
    matrix = (rng.normal(size=(6000, 24)) * rng.uniform(0.2, 3, (6000, 1)) + 5).astype(
        np.float32
    )
    neighbour_ids, distances = run_neighbour_search(
        spark, matrix, 10, sample_rows=100, tile_rows=300
    )
    exact_distances = compute_distances(matrix, 10)
    assert np.allclose(
        distances,
        np.take_along_axis(exact_distances, neighbour_ids, axis=1),
        rtol=1e-13,
        atol=0,
    )
    assert (np.diff(distances) >= 0).all()
    assert (distances <= np.sort(exact_distances)[:, 9:10] * (1 + 1e-12)).mean() >= 0.9


def test_breaks_ties_among_many_duplicates_by_smallest_id(spark):
    matrix = np.random.default_rng(8).normal(size=(600, 8)).astype(np.float32)
    matrix[::3] = matrix[0]
    neighbour_ids, _ = run_neighbour_search(spark, matrix, 20, recall=1)
    assert (
        neighbour_ids
        == np.argsort(compute_distances(matrix, 20), kind="stable")[:, :10]
    ).all()


def test_skips_invalid_rows_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
        [1.0],
    ]
    rows = [
        (0, [1.0, 0.0]),
        (1, [-2.0, 4.0]),
        (2, [1.0, 1.0]),
        (2, [1.0, 1.0]),
        (2, [9.0, 9.0]),
    ]
    rows += [(None, [1.0, 0.0]), *enumerate(invalid_vectors, 10)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    result = nearest_neighbours(
        vectors.filter("vec_id NOT IN (1, 2)"), vectors, recall=0.1
    )
    assert sorted(result.collect()) == [(0, 1, 2, 1.0), (0, 2, 1, 5.0)]
