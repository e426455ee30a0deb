"""Build line sketches in Arrow batches, which is much cheaper per word than Spark array lambdas."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.llm.batches import as_bytes, slice_bounds, with_computed_columns
from meterlake.llm.lines import PARITY_COLUMNS, WORDS_PER_EXTRA_MATCH, lines_of
from meterlake.llm.staging import cached_on_disk
from meterlake.llm.words import Words

# Pack this many counters into each row to avoid shuffling one row per counter.
_COUNTERS_PER_ROW = 16

# Bytes of text per slice, small enough for the working arrays to fit in the CPU cache.
_SLICE_SIZE = 1 << 18

_SKETCH = "size int, prefix array<int>, low_parity long, high_parity long"


@contextmanager
def sketched_in_numpy(
    docs: DataFrame, share: Fraction, counter_bits: int
) -> Iterator[DataFrame]:
    """A two-pass ``Sketcher``: count word frequencies, then sort each line's words by frequency."""
    # The broadcast holds one int per counter, regardless of corpus size.
    ranks = docs.sparkSession.sparkContext.broadcast(_rarity_ranks(docs, counter_bits))

    def sketch_batch(contents: pa.Array) -> dict[str, np.ndarray | pa.Array]:
        words = Words(as_bytes(contents))
        return _build_sketches(
            *_tokens_by_rarity(words, ranks.value, counter_bits), share
        )

    lines = with_computed_columns(
        lines_of(docs), [F.col("content")], _SKETCH, sketch_batch, _SLICE_SIZE
    )
    sketch = F.struct("size", "prefix", *PARITY_COLUMNS).alias("sketch")
    with cached_on_disk(
        lines.filter("size > 0").select("key", "place", sketch)
    ) as cached:
        yield cached


def _rarity_ranks(docs: DataFrame, counter_bits: int) -> np.ndarray:
    """Rank counters by the number of words in the corpus that hash to them, rarest first."""
    n_counters = 1 << counter_bits
    columns = [f"count_{slot}" for slot in range(min(_COUNTERS_PER_ROW, n_counters))]

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_counters, np.int64)
        for batch in batches:
            for start, end in slice_bounds(batch["text"], _SLICE_SIZE):
                hashes = Words(as_bytes(batch["text"][start:end])).hashes
                np.add.at(counts, _counter_index(hashes, counter_bits), 1)
        table = counts.reshape(-1, len(columns))
        nonzero_rows = np.flatnonzero(table.any(axis=1))
        yield pa.record_batch([nonzero_rows, *table[nonzero_rows].T], ["row", *columns])

    schema = ", ".join(f"{name} long" for name in ("row", *columns))
    sums = (
        docs.select("text")
        .mapInArrow(count_words, schema)
        .groupBy("row")
        .sum(*columns)
        .toArrow()
    )
    totals = np.zeros((n_counters // len(columns), len(columns)), np.int64)
    totals[sums["row"].to_numpy()] = np.column_stack(sums.columns[1:])
    return np.argsort(np.argsort(totals.ravel(), kind="stable")).astype(np.uint32)


def _counter_index(hashes: np.ndarray, counter_bits: int) -> np.ndarray:
    return hashes.view(np.int64) & ((1 << counter_bits) - 1)


def _tokens_by_rarity(
    words: Words, ranks: np.ndarray, counter_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of each line's distinct tokens, rarest first, and the line offsets.

    The counter bits of each word hash are replaced by the counter's rank and prefixed with the line
    number, so a single sort orders the words within every line and makes duplicates adjacent.
    """
    n_lines = len(words.counts)
    line_bits = n_lines.bit_length()
    word_ranks = ranks.take(_counter_index(words.hashes, counter_bits)).astype(
        np.uint64
    )
    sort_keys = word_ranks << (64 - counter_bits) | words.hashes >> counter_bits
    entries = np.sort(
        words.rows.view(np.uint64) << (64 - line_bits) | sort_keys >> line_bits
    )
    entries = np.append(entries[:1], entries[1:].compress(entries[1:] != entries[:-1]))
    bounds = np.searchsorted(
        entries, np.arange(n_lines + 1, dtype=np.uint64) << (64 - line_bits)
    )
    return (entries >> (32 - line_bits)).astype(np.int32), bounds


def _build_sketches(
    tokens: np.ndarray, bounds: np.ndarray, share: Fraction
) -> dict[str, np.ndarray | pa.Array]:
    def compute_parity(bit_masks: np.ndarray) -> np.ndarray:
        cumulative_xor = np.append(0, np.bitwise_xor.accumulate(bit_masks))[bounds]
        return cumulative_xor[1:] ^ cumulative_xor[:-1]

    sizes = np.diff(bounds)
    max_unmatched = sizes * (share.denominator - share.numerator) // share.denominator
    prefix_sizes = np.minimum(sizes, max_unmatched + 1 + sizes // WORDS_PER_EXTRA_MATCH)
    offsets = np.append(0, np.cumsum(prefix_sizes))
    prefix_indices = np.arange(offsets[-1]) + np.repeat(
        (bounds - offsets)[:-1], prefix_sizes
    )
    bit_masks = np.int64(1) << (tokens & 63)
    return {
        "size": sizes,
        "prefix": pa.ListArray.from_arrays(offsets, tokens[prefix_indices]),
        "low_parity": compute_parity(bit_masks * (~tokens >> 6 & 1)),
        "high_parity": compute_parity(bit_masks * (tokens >> 6 & 1)),
    }
