"""A corpus-wide index that finds every repeated n-gram in one shuffle.

One Spark row per n-gram would be several times the size of the corpus. Instead, the n-grams in each
slice of documents are shuffled as compressed columns, one row per shard of the fingerprint space.
N-grams are deduplicated within each slice before the shuffle, so frequent ones do not cause skew.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from meterlake.llm.batches import run_bounds, slice_bounds
from meterlake.llm.words import is_repeated, mix64

# Three parallel int64 arrays: n-gram fingerprint, owner id and start offset within the owner.
Occurrences = tuple[np.ndarray, np.ndarray, np.ndarray]

SHARD_ENTRIES = 1 << 20

_LINK_COLUMNS = ("fingerprint", "owner", "start", "earlier_owner", "earlier_start")


def link_repeated_occurrences(
    docs: DataFrame,
    extract_occurrences: Callable[[pa.RecordBatch], Occurrences],
    estimated_count: int,
) -> DataFrame:
    """Link each occurrence of a fingerprint to the previous one, ordered by owner and start.

    Returns ``fingerprint, owner, start, earlier_owner, earlier_start``. Occurrences are
    deduplicated on fingerprint, owner and start. Because links form chains, an owner has at most
    twice as many incoming links as n-grams, no matter how often it is duplicated. A link may skip
    occurrences in other slices, but every occurrence except the very first has one.

    ``docs`` must have a ``text`` column. ``estimated_count`` is the approximate number of
    occurrences and is only used to choose the shard count.
    """
    n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_shards = max(n_partitions, estimated_count // SHARD_ENTRIES)

    def shard_occurrences(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in slice_bounds(batch["text"]):
                deduped, links = _link_occurrences(
                    np.stack(extract_occurrences(batch[start:end]))
                )
                yield _serialize_shards(deduped, deduped[0] % n_shards, linked=False)
                yield _serialize_shards(links, mix64(links[1]) % n_shards, linked=True)

    def link_shard(shard: pa.Table) -> pa.Table:
        _, links = _link_occurrences(_deserialize_shards(shard, linked=False))
        return pa.table(
            list(np.hstack([links, _deserialize_shards(shard, linked=True)])),
            _LINK_COLUMNS,
        )

    return (
        docs.mapInArrow(
            shard_occurrences, "shard long, linked boolean, columns array<binary>"
        )
        .groupBy("shard")
        .applyInArrow(link_shard, ", ".join(f"{name} long" for name in _LINK_COLUMNS))
    )


def _link_occurrences(entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each fingerprint's first occurrence and links for the rest (one entry per column)."""
    repeated_mask = is_repeated(entries[0])
    sorted_idx = np.flatnonzero(repeated_mask)[np.lexsort(entries[::-1, repeated_mask])]
    later = entries[:, sorted_idx[1:]]
    earlier = entries[:, sorted_idx[:-1]]
    same_fingerprint = later[0] == earlier[0]
    links = np.vstack([later, earlier[1:]])[
        :, same_fingerprint & (later != earlier).any(axis=0)
    ]
    return np.delete(entries, sorted_idx[1:][same_fingerprint], axis=1), links


def _serialize_shards(
    entries: np.ndarray, shard_ids: np.ndarray, *, linked: bool
) -> pa.RecordBatch:
    # Sort stably by shard to preserve long runs of the same owner, which compress well.
    sort_keys = np.sort(shard_ids.astype(np.int64) << 32 | np.arange(len(shard_ids)))
    entries, shard_ids = entries.take(sort_keys & 0xFFFFFFFF, axis=1), sort_keys >> 32
    compress = zstandard.ZstdCompressor(level=1).compress
    bounds = list(run_bounds(shard_ids))
    columns = [
        [compress(column[start:end]) for column in entries] for start, end in bounds
    ]
    return pa.record_batch(
        {
            "shard": pa.array([shard_ids[start] for start, _ in bounds], pa.int64()),
            "linked": pa.array([linked] * len(bounds), pa.bool_()),
            "columns": pa.array(columns, pa.list_(pa.binary())),
        }
    )


def _deserialize_shards(shard: pa.Table, *, linked: bool) -> np.ndarray:
    blocks = shard["columns"].filter(shard["linked"].to_numpy() == linked).to_pylist()
    decompress = zstandard.ZstdDecompressor().decompress
    n_columns = len(_LINK_COLUMNS) if linked else 3
    data = b"".join(
        decompress(block[col_idx]) for col_idx in range(n_columns) for block in blocks
    )
    return np.frombuffer(data, np.int64).reshape(n_columns, -1)
