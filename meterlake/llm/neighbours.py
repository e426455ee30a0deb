"""Approximate nearest neighbour search by Euclidean distance, using cross-polytope LSH.

Each vector is hashed to one bucket per table, and each query probes several likely buckets. Rows
are grouped by bucket, and exact distances are computed within each group. Oversized buckets are
split into tiles. The probe count is tuned to the smallest that reaches the target recall, measured
against brute-force results for a sample of the queries.
"""

from __future__ import annotations

import logging
import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterlake.llm.batches import with_computed_columns
from meterlake.llm.cross_polytope import CrossPolytopeHasher
from meterlake.llm.staging import Store, stored, workspace
from meterlake.operators.skew import broadcast_if_small

log = logging.getLogger(__name__)

TABLES = 8
BUCKET_ROWS = 512
MIN_BUCKET_BITS = 4
SAMPLE_ROWS = 256

# Soft limit on rows per tile, applied separately to queries and vectors.
TILE_ROWS = 2048

# Maximum number of elements in a matrix used to rank probes.
_PROBE_CELLS = 1 << 21

_RESULT_SCHEMA = "query_id long, rank int, vec_id long, score double"


def nearest_neighbours(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 10,
    *,
    recall: float = 0.96,
    tables: int = TABLES,
    sample_rows: int = SAMPLE_ROWS,
    tile_rows: int = TILE_ROWS,
    seed: int = 0,
) -> DataFrame:
    """Find the approximate ``k`` nearest ``vectors`` for each query, excluding the query's own id.

    Both inputs have ``vec_id`` and ``embedding``. Returns ``query_id``, ``rank`` (1-based),
    ``vec_id`` and ``score``, the exact distance in double precision. Ties go to the smaller id.
    Queries whose buckets hold too few vectors fall back to brute force, so each gets ``k`` rows, or
    all candidates if there are fewer.

    Every vector is indexed. The hash functions are centred on ``sample_rows`` vectors, and the
    probe count is tuned to ``recall`` on the same number of queries. Only those samples are
    collected to the driver.

    Rows are dropped if the id is null, or if the embedding is null, is all zeros, contains a null
    or non-finite value, or differs from the most common dimension. Duplicate ids are resolved by
    keeping the smallest embedding.
    """
    if k < 1 or not 0 < recall <= 1:
        raise ValueError("k must be at least 1, and recall above 0 and at most 1")
    spark = vectors.sparkSession
    with workspace(spark) as store:
        corpus = store(_limit_duplicate_vectors(_clean_vectors(vectors), k))
        dim_counts = corpus.groupBy(F.size("embedding").alias("length")).agg(
            F.count("*").alias("rows")
        )
        dim, vector_count = dim_counts.orderBy(F.desc("rows"), "length").first() or (
            0,
            0,
        )
        corpus = corpus.filter(F.size("embedding") == dim)
        queries = store(_clean_vectors(queries).filter(F.size("embedding") == dim))
        if queries.isEmpty():
            return spark.createDataFrame([], _RESULT_SCHEMA)

        def brute_force_search(query_df: DataFrame) -> DataFrame:
            single_bucket = {"buckets": F.array(F.lit(0).cast("long"))}
            return search(
                query_df.withColumns(single_bucket), corpus.withColumns(single_bucket)
            )

        search = partial(_search_buckets, k=k, tile_rows=tile_rows, store=store)
        bucket_bits = max(MIN_BUCKET_BITS, round(math.log2(vector_count / BUCKET_ROWS)))
        vector_sample = _to_matrix(
            _sample(corpus, sample_rows, seed).toArrow()["embedding"]
        )
        hasher = CrossPolytopeHasher(vector_sample, tables, bucket_bits, seed)
        query_sample = store(_sample(queries, sample_rows, seed))
        n_probes = _tune_probes(
            hasher, query_sample, brute_force_search(query_sample), corpus, recall
        )

        neighbours = store(
            search(
                store(_with_buckets(queries, hasher, n_probes)),
                store(_with_buckets(corpus, hasher, 1)),
            )
        )
        complete_ids = neighbours.filter(F.col("rank") == k).select(
            F.col("query_id").alias("vec_id")
        )
        incomplete = store(queries.join(complete_ids, "vec_id", "left_anti"))
        if not incomplete.isEmpty():
            neighbours = _top_k_per_query(
                neighbours.unionByName(brute_force_search(incomplete)), k
            )
        return stored(neighbours)


def _clean_vectors(df: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_nonzero = F.exists("embedding", lambda value: value != 0)
    return (
        df.filter(F.isnotnull("vec_id") & is_finite & is_nonzero)
        .groupBy(F.col("vec_id").cast("long").alias("vec_id"))
        .agg(F.min("embedding").alias("embedding"))
    )


def _limit_duplicate_vectors(vectors: DataFrame, k: int) -> DataFrame:
    """Keep the ``k + 1`` smallest ids per distinct embedding; no others can appear in a result.

    Spark also applies the rank limit before the shuffle, so heavy duplication does not cause skew.
    """
    row_num = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    return (
        vectors.withColumn("copy", row_num).filter(F.col("copy") <= k + 1).drop("copy")
    )


def _sample(df: DataFrame, size: int, seed: int) -> DataFrame:
    return df.orderBy(F.xxhash64(F.lit(seed), "vec_id")).limit(size)


def _tune_probes(
    hasher: CrossPolytopeHasher,
    query_sample: DataFrame,
    ground_truth: DataFrame,
    corpus: DataFrame,
    recall: float,
) -> int:
    """Return the number of probes per table needed to reach ``recall`` on ``query_sample``."""
    true_neighbours = ground_truth.join(
        query_sample.toDF("query_id", "query"), "query_id"
    )
    pairs = corpus.join(F.broadcast(true_neighbours), "vec_id").toArrow()
    if not pairs.num_rows:
        return 1
    true_buckets = hasher.probes(_to_matrix(pairs["embedding"]), 1)
    _, first_idx, query_idx = np.unique(
        pairs["query_id"], return_index=True, return_inverse=True
    )
    queries = _to_matrix(pairs["query"])[first_idx]
    n_probes = 1
    while True:
        sample_recall = (
            (
                _compute_probe_buckets(hasher, queries, n_probes)[query_idx]
                == true_buckets
            )
            .any(axis=(1, 2))
            .mean()
        )
        if sample_recall >= recall or n_probes == hasher.buckets:
            log.info(
                "%d of %d buckets per table give recall %.3f",
                n_probes,
                hasher.buckets,
                sample_recall,
            )
            return n_probes
        n_probes = min(hasher.buckets, math.ceil(n_probes * 1.2))


def _with_buckets(
    df: DataFrame, hasher: CrossPolytopeHasher, n_probes: int
) -> DataFrame:
    def compute_buckets(embeddings: pa.Array) -> dict[str, list]:
        buckets = _compute_probe_buckets(hasher, _to_matrix(embeddings), n_probes)
        return {"buckets": list(buckets.reshape(len(embeddings), -1))}

    return with_computed_columns(
        df, [F.col("embedding")], "buckets array<long>", compute_buckets
    )


def _compute_probe_buckets(
    hasher: CrossPolytopeHasher, vectors: np.ndarray, n_probes: int
) -> np.ndarray:
    chunk_size = max(1, _PROBE_CELLS // (n_probes**2 + 4 * vectors.shape[1]))
    chunks = (
        vectors[start : start + chunk_size]
        for start in range(0, len(vectors), chunk_size)
    )
    return np.concatenate([hasher.probes(chunk, n_probes) for chunk in chunks])


def _search_buckets(
    queries: DataFrame, vectors: DataFrame, k: int, tile_rows: int, store: Store
) -> DataFrame:
    """Return each query's top ``k`` vectors among those that share one of its ``buckets``."""
    bucketed = (
        queries.withColumn("is_query", F.lit(True))
        .unionByName(vectors.withColumn("is_query", F.lit(False)))
        .select("vec_id", "embedding", "is_query", F.explode("buckets").alias("bucket"))
    )
    is_query = F.col("is_query")
    skewed_buckets = store(
        bucketed.groupBy("bucket")
        .agg(
            F.ceil(F.count_if(is_query) / tile_rows).alias("query_pieces"),
            F.ceil(F.count_if(~is_query) / tile_rows).alias("vector_pieces"),
        )
        .filter("query_pieces > 1 OR vector_pieces > 1")
    )
    grid_rows, grid_cols = (
        F.greatest(name, F.lit(1)) for name in ("query_pieces", "vector_pieces")
    )
    salt = F.pmod(
        F.xxhash64("vec_id"), F.when(is_query, grid_rows).otherwise(grid_cols)
    )
    tile_ids = F.when(
        is_query, F.sequence(salt * grid_cols, (salt + 1) * grid_cols - 1)
    ).otherwise(F.sequence(salt, grid_rows * grid_cols - 1, grid_cols))
    candidates = (
        bucketed.join(
            broadcast_if_small(skewed_buckets, skewed_buckets.count()), "bucket", "left"
        )
        .select(*bucketed.columns, F.explode(tile_ids).alias("tile"))
        .groupBy("bucket", "tile")
        .applyInArrow(
            lambda tile: _search_tile(tile, k),
            "query_id long, vec_id long, score double",
        )
    )
    return _top_k_per_query(candidates, k)


def _top_k_per_query(candidates: DataFrame, k: int) -> DataFrame:
    """Keep the ``k`` nearest vectors per query, deduplicating repeated candidates."""
    rank = F.dense_rank().over(
        Window.partitionBy("query_id").orderBy("score", "vec_id")
    )
    ranked = candidates.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.filter(F.col("rank") <= k).distinct()


def _search_tile(tile: pa.Table, k: int) -> pa.Table:
    """Find the ``k`` nearest vectors for each query within one tile."""
    is_query = tile["is_query"].to_numpy()
    ids = tile["vec_id"].to_numpy()
    matrix = _to_matrix(tile["embedding"])
    vectors = matrix[~is_query]
    vector_ids = ids[~is_query]
    squared_norms = np.einsum("ij,ij->i", matrix, matrix)

    # Shortlist with one matrix product, allowing for rounding error, then rerank by exact distance.
    estimates = squared_norms[~is_query] - 2 * (matrix[is_query] @ vectors.T)
    if len(vectors) > k + 1:
        cutoffs = np.partition(estimates, k, axis=1)[:, k] + 1e-9 * squared_norms.max()
    else:
        cutoffs = np.full(len(estimates), np.inf)

    results = [(ids[:0], ids[:0], np.zeros(0))]
    for query_id, query, row, cutoff in zip(
        ids[is_query], matrix[is_query], estimates, cutoffs
    ):
        shortlist = np.flatnonzero(~(row > cutoff) & (vector_ids != query_id))
        distances = np.sqrt(np.square(vectors[shortlist] - query).sum(axis=1))
        top_k = np.lexsort((vector_ids[shortlist], distances))[:k]
        results.append(
            (
                np.full(len(top_k), query_id),
                vector_ids[shortlist[top_k]],
                distances[top_k],
            )
        )
    return pa.table(
        list(map(np.concatenate, zip(*results))), ["query_id", "vec_id", "score"]
    )


def _to_matrix(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    values = pc.list_flatten(embeddings).cast(pa.float64()).to_numpy()
    return values.reshape(len(embeddings), -1)
