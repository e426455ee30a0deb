"""Exact Jaccard similarity join of documents on word shingles, using signature trees.

A single tree over the whole corpus would prune nothing, because the bitmaps near its root saturate.
Spark therefore first assigns documents to blocks so that every similar pair shares a block:

1. documents with identical shingle sets are deduplicated to one set;
2. a corpus-wide index finds the shingles that each set shares with any other, and sets with too
   few to reach the threshold are dropped;
3. prefix filtering assigns the remaining sets to the blocks of their rarest shingles, with the
   prefix length determined by the threshold.

A signature tree is then built per block. Blocks too large for one task are split into tiles.
Shingles and sets are identified by 64-bit fingerprints.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlake.llm.batches import as_bytes, with_computed_columns
from meterlake.llm.columns import (
    threshold_to_fraction,
    ceil_fraction_of,
    unique_column_name,
)
from meterlake.llm.components import connected_components
from meterlake.llm.repeats import Occurrences, link_repeated_occurrences
from meterlake.llm.signature_tree import SignatureTree
from meterlake.llm.staging import Store, stored, workspace
from meterlake.llm.words import Words, compute_per_text_keys

# Shingles per chunk of a block. Each set weighs at least _MIN_WEIGHT, to also bound the set count.
SHINGLES_PER_CHUNK = 400_000
_MIN_WEIGHT = 200


def near_duplicate_groups(
    docs_df: DataFrame,
    threshold: float = 0.8,
    shingle_size: int = 5,
    piece_shingles: int = SHINGLES_PER_CHUNK,
) -> DataFrame:
    """Group documents into connected components of pairs with at least ``threshold`` similarity.

    Each document is a set of distinct ``shingle_size``-word n-grams, with ASCII letters lowercased.
    A shorter text forms a single shingle. A text that is null or has no words matches nothing.

    Returns one row per input row: ``doc_id``, ``text_hash``, ``n_shingles``, ``component_id``
    (the group's smallest ``doc_id``) and ``is_first``, which flags the group's representative text.
    Rows with duplicate ids are compared independently. Rows with a null id are matched normally; a
    group of only such rows has a null ``component_id``. ``piece_shingles`` bounds per-task memory
    and does not affect the result.
    """
    min_jaccard = threshold_to_fraction(threshold)
    with workspace(docs_df.sparkSession) as store:
        doc_sets_df = store(_shingle_sets(docs_df, shingle_size))
        sets_df = store(
            _candidate_sets(docs_df, doc_sets_df, shingle_size, min_jaccard)
        )
        roots_df = _merge_blocks(
            sets_df,
            _assign_blocks(sets_df, min_jaccard, piece_shingles, store),
            min_jaccard,
            store,
        )
        grouped_df = store(
            doc_sets_df.join(roots_df, "set_id", "left").withColumn(
                "root", F.coalesce("root", "set_id")
            )
        )
        return stored(_assign_group_ids(grouped_df, store))


def drop_near_duplicates(
    docs_df: DataFrame, threshold: float = 0.8, shingle_size: int = 5
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each group from :func:`near_duplicate_groups`.

    All columns are preserved. Rows with the same id and text are deduplicated.
    """
    key_col = unique_column_name(docs_df, "document")
    representatives_df = near_duplicate_groups(docs_df, threshold, shingle_size).filter(
        "is_first"
    )
    return (
        docs_df.withColumn(
            key_col, F.struct("doc_id", F.xxhash64("text").alias("text_hash"))
        )
        .dropDuplicates([key_col])
        .join(
            representatives_df.select(F.struct("doc_id", "text_hash").alias(key_col)),
            key_col,
            "left_semi",
        )
        .drop(key_col)
    )


def similar_pairs(
    docs_df: DataFrame,
    threshold: float = 0.8,
    shingle_size: int = 5,
    piece_shingles: int = SHINGLES_PER_CHUNK,
) -> DataFrame:
    """Return the edges of :func:`near_duplicate_groups`: ``doc_id``, ``other_id`` and ``jaccard``.

    Documents with identical sets are represented by their smallest id, and the others are paired
    only with that id. All similar pairs of representatives are returned, so a large cluster of
    distinct near-duplicates produces many rows. ``doc_id`` is the smaller id of each pair. Rows
    with a null id are ignored.
    """
    min_jaccard = threshold_to_fraction(threshold)
    docs_df = docs_df.filter(F.isnotnull("doc_id"))

    def find_tile_pairs(tile: pa.Table) -> pa.Table:
        matches = np.array(
            list(_build_signature_tree(tile, min_jaccard).similar_pairs()), np.int64
        ).reshape(-1, 3)
        set_ids, sizes = (
            tile[col_name].to_numpy()[matches[:, :2]] for col_name in ("set_id", "size")
        )
        jaccard = matches[:, 2] / (sizes.sum(axis=1) - matches[:, 2])
        return pa.table(
            {"a": set_ids.min(axis=1), "b": set_ids.max(axis=1), "jaccard": jaccard}
        )

    with workspace(docs_df.sparkSession) as store:
        doc_sets_df = store(_shingle_sets(docs_df, shingle_size)).filter(
            "n_shingles > 0"
        )
        sets_df = store(
            _candidate_sets(docs_df, doc_sets_df, shingle_size, min_jaccard)
        )
        blocks_df = _assign_blocks(sets_df, min_jaccard, piece_shingles, store)
        tiles_df = _replicate_to_tiles(blocks_df, F.lit(True), F.col("pieces")).join(
            sets_df, "set_id"
        )
        edges_df = tiles_df.groupBy("block", "tile").applyInArrow(
            find_tile_pairs, "a long, b long, jaccard double"
        )
        representatives_df = store(
            doc_sets_df.groupBy("set_id").agg(F.min("doc_id").alias("name"))
        )
        cross_set_pairs_df = (
            edges_df.distinct()
            .join(representatives_df.toDF("a", "first"), "a")
            .join(representatives_df.toDF("b", "second"), "b")
            .select(
                F.least("first", "second"), F.greatest("first", "second"), "jaccard"
            )
        )
        same_set_pairs_df = (
            doc_sets_df.join(representatives_df, "set_id")
            .select("name", "doc_id", F.lit(1.0))
            .distinct()
        )
        pairs_df = cross_set_pairs_df.union(same_set_pairs_df).toDF(
            "doc_id", "other_id", "jaccard"
        )
        return stored(pairs_df.filter("doc_id != other_id"))


def _assign_group_ids(grouped_df: DataFrame, store: Store) -> DataFrame:
    """Replace each group's ``root`` with the id of its first document, and flag that document."""
    sort_key = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "text_hash")
    has_words = F.col("n_shingles") > 0
    representatives_df = store(
        grouped_df.filter(has_words).groupBy("root").agg(F.min(sort_key).alias("first"))
    )
    joined_df = grouped_df.filter(has_words).join(representatives_df, "root")
    return joined_df.unionByName(
        grouped_df.filter(~has_words).withColumn("first", sort_key)
    ).select(
        "doc_id",
        "text_hash",
        "n_shingles",
        F.col("first.doc_id").alias("component_id"),
        (sort_key == F.col("first")).alias("is_first"),
    )


def _compute_shingles(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's distinct shingles, their row indices, and each text's set fingerprint."""
    words = Words([text.lower() for text in as_bytes(texts)])
    ngrams = words.ngrams(shingle_size, whole_if_short=True)
    keys = compute_per_text_keys(ngrams)
    order = np.argsort(keys)
    duplicate_indices = order[1:][keys[order[1:]] == keys[order[:-1]]]
    shingles = np.delete(ngrams.fingerprint, duplicate_indices)
    row_indices = np.delete(ngrams.row, duplicate_indices)
    set_ids = np.zeros(len(texts), np.int64)
    np.add.at(set_ids, row_indices, shingles)
    return shingles, row_indices, set_ids


def _shingle_sets(docs_df: DataFrame, shingle_size: int) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``set_id`` and ``n_shingles`` for each row."""

    def compute_set_columns(texts: pa.Array) -> dict[str, np.ndarray]:
        _, row_indices, set_ids = _compute_shingles(texts, shingle_size)
        return {
            "set_id": set_ids,
            "n_shingles": np.bincount(row_indices, minlength=len(texts)),
        }

    texts_df = docs_df.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    doc_sets_df = with_computed_columns(
        texts_df, [F.col("text")], "set_id long, n_shingles long", compute_set_columns
    )
    return doc_sets_df.drop("text")


def _candidate_sets(
    docs_df: DataFrame, doc_sets_df: DataFrame, shingle_size: int, min_jaccard: Fraction
) -> DataFrame:
    """Return ``set_id``, ``size`` and shared ``shingles`` for sets with enough overlap to match."""

    def extract_occurrences(batch: pa.RecordBatch) -> Occurrences:
        shingles, row_indices, set_ids = _compute_shingles(batch["text"], shingle_size)
        return shingles, set_ids[row_indices], np.zeros_like(row_indices)

    total_shingles = doc_sets_df.agg(F.zeroifnull(F.sum("n_shingles"))).first()[0]
    sizes_df = doc_sets_df.select(
        "set_id", F.col("n_shingles").alias("size")
    ).distinct()
    return (
        link_repeated_occurrences(
            docs_df.select("text"), extract_occurrences, total_shingles
        )
        .select(
            "fingerprint", F.explode(F.array("owner", "earlier_owner")).alias("set_id")
        )
        .groupBy("set_id")
        .agg(F.collect_set("fingerprint").alias("shingles"))
        .join(sizes_df, "set_id")
        .filter(F.size("shingles") >= ceil_fraction_of(min_jaccard, F.col("size")))
    )


def _assign_blocks(
    sets_df: DataFrame, min_jaccard: Fraction, piece_shingles: int, store: Store
) -> DataFrame:
    """Assign sets to blocks, returning ``block``, ``set_id``, ``load``, ``pieces`` and ``hub``.

    Two similar sets must share one of their rarest shingles. A shingle's block key is the smallest
    ``set_id`` containing it, so the many shingles of a near-duplicate cluster map to few blocks.
    ``load`` is the fraction of a chunk that the set occupies, ``pieces`` is the block's chunk
    count, and ``hub`` is the block's most representative set.
    """
    num_shared = F.size("shingles")
    postings_df = sets_df.select(
        "set_id",
        "size",
        (num_shared - ceil_fraction_of(min_jaccard, F.col("size")) + 1).alias("prefix"),
        F.explode("shingles").alias("shingle"),
    )
    shingle_stats_df = store(
        postings_df.groupBy("shingle").agg(
            F.count("*").alias("holders"), F.min("set_id").alias("block")
        )
    )
    set_window = Window.partitionBy("set_id")
    weight = F.greatest(F.count("*").over(set_window), F.lit(_MIN_WEIGHT))
    memberships_df = store(
        postings_df.join(shingle_stats_df, "shingle")
        .withColumns(
            {
                "rank": F.row_number().over(
                    set_window.orderBy("holders", "block", "shingle")
                ),
                "typicality": F.sum("holders").over(set_window) / F.col("size"),
                "load": weight / piece_shingles,
            }
        )
        .filter("rank <= prefix AND holders > 1")
        .select("block", "set_id", "load", "typicality")
        .distinct()
    )
    block_stats_df = store(
        memberships_df.groupBy("block")
        .agg(
            F.count("*").alias("sets"),
            F.ceil(F.sum("load")).alias("pieces"),
            F.max_by("set_id", "typicality").alias("hub"),
        )
        .filter("sets > 1")
    )
    return store(
        memberships_df.join(block_stats_df, "block").drop("typicality", "sets")
    )


def _merge_blocks(
    sets_df: DataFrame, blocks_df: DataFrame, min_jaccard: Fraction, store: Store
) -> DataFrame:
    """Return ``set_id`` and the ``root`` of its connected component for every non-root set.

    Each chunk of a block is first joined with itself and the block's hub, which connects a large
    near-duplicate cluster in linear time. Only sets outside the block's main component then need
    to be compared with the other chunks.
    """

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        merged_roots = _build_signature_tree(tile, min_jaccard).merge_groups(
            tile["root"].to_pylist()
        )
        return pa.table({"a": tile["root"], "b": pa.array(merged_roots, pa.int64())})

    def find_components(tiles_df: DataFrame) -> DataFrame:
        tile_sets_df = tiles_df.select("block", "tile", "set_id", "root").join(
            sets_df, "set_id"
        )
        edges_df = tile_sets_df.groupBy("block", "tile").applyInArrow(
            find_tile_edges, "a long, b long"
        )
        return connected_components(edges_df, store)

    chunk_ids = F.when(
        F.col("set_id") == F.col("hub"), _all_chunk_ids(F.col("pieces"))
    ).otherwise(F.array(_chunk_id(F.col("pieces"))))
    tiles_df = blocks_df.withColumns(
        {"root": F.col("set_id"), "tile": F.explode(chunk_ids)}
    )
    roots_df = find_components(tiles_df).toDF("set_id", "root")

    split_blocks_df = blocks_df.filter("pieces > 1")
    if split_blocks_df.isEmpty():
        return roots_df
    split_blocks_df = store(
        split_blocks_df.join(roots_df, "set_id", "left").withColumn(
            "root", F.coalesce("root", "set_id")
        )
    )
    unresolved_df = store(_main_components(split_blocks_df))
    if unresolved_df.isEmpty():
        return roots_df
    is_outside_main = F.col("root") != F.col("main")
    tiles_df = _replicate_to_tiles(
        split_blocks_df.join(unresolved_df, "block"),
        is_outside_main,
        F.col("stray_pieces"),
    )
    merges_df = find_components(tiles_df)
    remapped_df = roots_df.join(merges_df.toDF("root", "new_root"), "root", "left")
    return remapped_df.select(
        "set_id", F.coalesce("new_root", "root").alias("root")
    ).union(merges_df)


def _main_components(blocks_df: DataFrame) -> DataFrame:
    """Find the largest component by load, ``main``, in each block with multiple components.

    ``stray_pieces`` is the number of chunks needed for the remaining components.
    """
    return (
        blocks_df.groupBy("block", "root")
        .agg(F.sum("load").alias("load"))
        .groupBy("block")
        .agg(
            F.max_by("root", "load").alias("main"),
            F.ceil(F.sum("load") - F.max("load")).alias("stray_pieces"),
        )
        .filter("stray_pieces > 0")
    )


def _replicate_to_tiles(
    blocks_df: DataFrame, is_probe: Column, num_probe_chunks: Column
) -> DataFrame:
    """Replicate sets to their tiles, where a ``tile`` pairs a probe chunk with a block chunk."""

    def get_tile_id(probe_chunk: Column, target_chunk: Column) -> Column:
        return probe_chunk * F.col("pieces") + target_chunk

    num_chunks = F.col("pieces")
    target_tiles = F.transform(
        _all_chunk_ids(num_probe_chunks),
        lambda chunk: get_tile_id(chunk, _chunk_id(num_chunks)),
    )
    probe_tiles = F.transform(
        _all_chunk_ids(num_chunks),
        lambda chunk: get_tile_id(_chunk_id(num_probe_chunks), chunk),
    )
    tile_ids = F.when(is_probe, F.array_union(target_tiles, probe_tiles)).otherwise(
        target_tiles
    )
    return blocks_df.withColumn("tile", F.explode(tile_ids))


def _chunk_id(num_chunks: Column) -> Column:
    return F.pmod(F.xxhash64("set_id", "block"), num_chunks)


def _all_chunk_ids(num_chunks: Column) -> Column:
    return F.sequence(F.lit(0).cast("long"), num_chunks - 1)


def _build_signature_tree(tile: pa.Table, min_jaccard: Fraction) -> SignatureTree:
    shingles = tile["shingles"]
    tokens = pc.list_flatten(shingles)
    counts = pc.list_value_length(shingles)
    return SignatureTree(
        tokens.to_numpy(), counts.to_numpy(), tile["size"].to_numpy(), min_jaccard
    )
