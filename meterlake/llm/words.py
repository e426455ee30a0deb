"""Vectorized word splitting and n-gram fingerprinting for batches of texts."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

# Odd 64-bit constants of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)

_LANE_BYTES = 8

# Number of lane bits past the end of a word, indexed by the bytes remaining in the word.
_EXCESS_BITS = 8 * (_LANE_BYTES - np.arange(_LANE_BYTES + 1, dtype=np.uint64))


class Ngrams(NamedTuple):
    """N-gram occurrences, ordered by row and then by word offset."""

    fingerprint: np.ndarray
    row: np.ndarray
    start: np.ndarray


class Words:
    """A batch of UTF-8 texts split into words on ASCII whitespace."""

    def __init__(self, texts: Sequence[bytes]) -> None:
        joined = b" " + b" ".join(texts) + b" " * _LANE_BYTES
        data = np.frombuffer(joined, np.uint8)
        is_whitespace = (data == ord(" ")) | ((data >= ord("\t")) & (data <= ord("\r")))
        boundaries = np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1]) + 1
        starts, ends = boundaries[::2], boundaries[1::2]
        text_starts = np.cumsum([1, *(len(text) + 1 for text in texts)])

        self.offsets = np.searchsorted(starts, text_starts)
        self.counts = np.diff(self.offsets)
        self.rows = np.repeat(np.arange(len(texts)), self.counts)
        self.hashes = _hash_ranges(joined, starts, ends - starts)

    def ngrams(self, n: int, *, whole_if_short: bool = False) -> Ngrams:
        """Return the word n-grams of each text with their 64-bit fingerprints.

        With ``whole_if_short``, a text of 1 to ``n - 1`` words counts as a single n-gram.
        """
        word_indices = np.arange(len(self.rows))
        starts = word_indices - self.offsets[self.rows]
        is_ngram_start = starts + n <= self.counts[self.rows]
        if whole_if_short:
            is_ngram_start |= starts == 0

        # Zero-pad each text so that a short text's n-gram does not extend into the next text.
        padded_indices = word_indices + self.rows * (n - 1)
        size = len(word_indices) + len(self.counts) * (n - 1)
        padded_hashes = np.zeros(size + n - 1, np.uint64)
        padded_hashes[padded_indices] = self.hashes
        ngram_hashes = padded_hashes[:size].copy()
        for offset in range(1, n):
            ngram_hashes *= _GOLDEN_GAMMA
            ngram_hashes += padded_hashes[offset : offset + size]
        fingerprints = mix64(ngram_hashes[padded_indices[is_ngram_start]]).view(
            np.int64
        )
        return Ngrams(fingerprints, self.rows[is_ngram_start], starts[is_ngram_start])


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash from 64-bit integers to ``uint64``."""
    mixed = values.view(np.uint64)
    mixed = (mixed ^ (mixed >> 30)) * _MIX_1
    mixed = (mixed ^ (mixed >> 27)) * _MIX_2
    return mixed ^ (mixed >> 31)


def compute_per_text_keys(ngrams: Ngrams) -> np.ndarray:
    """Return keys that match only for identical n-grams within the same text."""
    return (
        ngrams.fingerprint.view(np.uint64) + ngrams.row.view(np.uint64) * _GOLDEN_GAMMA
    )


def is_repeated(keys: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the keys that occur more than once."""
    order = np.argsort(keys)
    sorted_keys = keys[order]
    duplicate_indices = np.flatnonzero(sorted_keys[1:] == sorted_keys[:-1])
    mask = np.zeros(len(keys), bool)
    mask[order[duplicate_indices]] = mask[order[duplicate_indices + 1]] = True
    return mask


def _hash_ranges(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash byte ranges in 8-byte lanes. ``data`` must extend 8 bytes past the last range."""
    lanes = np.ndarray(len(data) - _LANE_BYTES + 1, "<u8", data, strides=(1,))

    def hash_lanes(offsets: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        excess_bits = _EXCESS_BITS.take(remaining, mode="clip")
        return mix64(
            (lanes[offsets] << excess_bits)
            ^ (remaining.view(np.uint64) * _GOLDEN_GAMMA)
        )

    # Most words fit in a single lane, so only longer words need the extra indexing below.
    hashes = hash_lanes(starts, lengths)
    long_word_indices = np.flatnonzero(lengths > _LANE_BYTES)
    lane_counts = (lengths[long_word_indices] - 1) // _LANE_BYTES
    word_indices = np.repeat(long_word_indices, lane_counts)
    first_lanes = np.repeat(np.cumsum(lane_counts) - lane_counts, lane_counts)
    lane_offsets = (np.arange(len(word_indices)) - first_lanes + 1) * _LANE_BYTES
    np.add.at(
        hashes,
        word_indices,
        hash_lanes(
            starts[word_indices] + lane_offsets, lengths[word_indices] - lane_offsets
        ),
    )
    return hashes
