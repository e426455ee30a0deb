"""Batched unigram tokenization using a double-array trie and Viterbi search in NumPy."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from meterlake.llm.batches import run_bounds

# SentencePiece conventions: the whitespace marker, the surface form of the unknown piece, and the
# penalty subtracted from the minimum piece score for out-of-vocabulary characters.
SPACE_MARKER = "▁"
UNKNOWN_SURFACE = " ⁇ "
FALLBACK_PENALTY = 10.0

# This byte never occurs in valid UTF-8, so no piece can span it.
_SEPARATOR = 0xFF


class DoubleArrayTrie:
    """Array-backed trie where the transition from ``node`` on ``byte`` is ``base[node] + byte``.

    A transition is valid if ``check`` at the target slot equals ``node`` (Aoe, 1989).
    """

    def __init__(self, values: Mapping[bytes, int]) -> None:
        # Reserve the first 256 slots so that base offsets are never negative.
        occupied = bytearray(b"\1" * 256 + bytes(512))
        bases, parents, node_values = {}, {}, {}
        stack, search_start = [(0, sorted(values), 0)], 0
        while stack:
            node, keys, depth = stack.pop()
            if keys and len(keys[0]) == depth:
                node_values[node] = values[keys.pop(0)]
            branches = {
                byte: list(child_keys)
                for byte, child_keys in groupby(keys, lambda key: key[depth])
            }
            if not branches:
                continue
            # Single-child nodes fill gaps; other nodes resume the search from the furthest fit.
            min_byte = min(branches)
            slot = occupied.find(0, search_start if len(branches) > 1 else 0)
            while any(occupied[slot - min_byte + byte] for byte in branches):
                slot = occupied.find(0, slot + 1)
            search_start = max(search_start, slot)
            occupied.extend(bytes(max(0, slot + 768 - len(occupied))))
            bases[node] = slot - min_byte
            for byte, child_keys in branches.items():
                child = slot - min_byte + byte
                occupied[child], parents[child] = 1, node
                stack.append((child, child_keys, depth + 1))

        self._base = _to_dense_array(bases, len(occupied), 0)
        self._check = _to_dense_array(parents, len(occupied), -1)
        self._value = _to_dense_array(node_values, len(occupied), -1)

    def prefixes(
        self, data: np.ndarray, starts: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the starts, ends and values of keys matching at ``starts``, shortest keys first.

        ``data`` must end with a sentinel byte that does not occur in any key.
        """
        nodes, length = np.zeros(len(starts), np.int32), 0
        while len(starts):
            children = self._base[nodes] + data[starts + length]
            valid = self._check[children] == nodes
            starts = starts[valid]
            nodes = children[valid]
            length = length + 1
            values = self._value[nodes]
            is_key = values >= 0
            yield starts[is_key], starts[is_key] + length, values[is_key]


class UnigramModel:
    """Unigram tokenizer that selects the sequence of pieces with the highest total log score.

    Text is not normalized and out-of-vocabulary characters use byte fallback, so encoding is
    lossless. This also holds for a literal space marker, which is encoded as bytes.
    """

    def __init__(self, model_proto: bytes) -> None:
        """Load the vocabulary from the contents of a SentencePiece ``.model`` file."""
        processor = SentencePieceProcessor(model_proto=model_proto)
        ids = range(processor.get_piece_size())
        surfaces = [_get_surface_bytes(processor, piece_id) for piece_id in ids]
        byte_ids = {
            surfaces[piece_id][0]: piece_id
            for piece_id in ids
            if processor.is_byte(piece_id)
        }
        if len(byte_ids) < 256:
            raise ValueError("The model must have been trained with byte fallback")
        pieces = {
            surfaces[piece_id]: piece_id
            for piece_id in ids
            if _is_text_piece(processor, piece_id)
        }

        self._prefix = (
            b" " if processor.normalize("a").startswith(SPACE_MARKER) else b""
        )
        self._unknown_id = processor.unk_id()
        self._surfaces = pa.array(surfaces, pa.binary())
        self._byte_ids = _to_dense_array(byte_ids, 256, 0)
        self._scores = _compute_log_scores(
            np.array(processor.get_score(list(ids))), list(pieces.values())
        )
        self._trie = DoubleArrayTrie(pieces)
        # Text can be split between two bytes unless they are adjacent within a piece or character.
        inseparable = np.zeros((256, 256), bool)
        inseparable[:, 0x80:0xC0] = True
        for left, right in {pair for piece in pieces for pair in zip(piece, piece[1:])}:
            inseparable[left, right] = True
        self._separable = ~inseparable.ravel()

    @property
    def scores(self) -> np.ndarray:
        """The log score of each piece, indexed by id."""
        return self._scores

    def encode(self, texts: Sequence[bytes]) -> pa.ListArray:
        """Encode each UTF-8 text as a list of piece ids.

        Texts are first split at boundaries that no piece can span. This does not affect the result
        and produces short segments, which are deduplicated before the Viterbi search.
        """
        texts = [self._prefix + text if text else b"" for text in texts]
        data = np.frombuffer(b"".join(texts), np.uint8)
        text_offsets = np.cumsum([0, *map(len, texts)])
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = self._separable[data[:-1].astype(np.uint16) << 8 | data[1:]]
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)

        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(data)]
        segments = pa.Array.from_buffers(
            pa.large_binary(), len(boundaries) - 1, buffers
        )
        dict_encoded = segments.dictionary_encode()
        ids = self._best_paths(dict_encoded.dictionary.to_pylist()).take(
            dict_encoded.indices
        )
        offsets = ids.offsets.take(np.searchsorted(boundaries, text_offsets))
        return pa.ListArray.from_arrays(offsets, ids.values)

    def decode(self, ids: pa.ListArray) -> list[str | None]:
        """Decode each list of piece ids to text.

        Control pieces are omitted, null or out-of-range ids decode as the unknown piece, and
        invalid UTF-8 bytes are replaced with U+FFFD.
        """
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        flat_ids = np.where(
            (flat_ids >= 0) & (flat_ids < len(self._surfaces)),
            flat_ids,
            self._unknown_id,
        )
        offsets = np.append(0, np.cumsum(ids.value_lengths().fill_null(0)))
        surfaces = pa.ListArray.from_arrays(
            offsets, self._surfaces.take(flat_ids), mask=ids.is_null()
        )
        return [
            (
                None
                if text is None
                else text.removeprefix(self._prefix).decode(errors="replace")
            )
            for text in pc.binary_join(surfaces, b"").to_pylist()
        ]

    def _best_paths(self, segments: list[bytes]) -> pa.ListArray:
        """Run a vectorized Viterbi search over all segments, advancing one byte per step."""
        data = np.frombuffer(bytes([_SEPARATOR]).join([*segments, b""]), np.uint8)
        segment_ends = np.flatnonzero(data == _SEPARATOR)
        lengths = np.diff(segment_ends, prepend=-1)
        depth = (
            np.arange(len(data)) - np.repeat(segment_ends + 1 - lengths, lengths)
        ).astype(np.int32)

        starts, ends, ids, scores = self._lattice(data)
        packed_edges = np.sort(
            depth[ends].astype(np.int64) << 32 | np.arange(len(ends))
        )
        best_scores = np.where(depth == 0, 0.0, -np.inf)
        backpointers = np.zeros(len(data), np.int64)
        for run_start, run_end in run_bounds(packed_edges >> 32):
            edges = packed_edges[run_start:run_end] & 0xFFFFFFFF
            edge_ends = ends[edges]
            path_scores = best_scores[starts[edges]] + scores[edges]
            np.maximum.at(best_scores, edge_ends, path_scores)
            # Break ties in favor of longer pieces, which come later in the lattice.
            is_best = path_scores == best_scores[edge_ends]
            np.maximum.at(backpointers, edge_ends[is_best], edges[is_best])

        on_path = np.zeros(len(data), bool)
        positions = segment_ends
        while len(positions):
            on_path[positions] = True
            positions = starts[backpointers[positions]]
            positions = positions[depth[positions] > 0]
        path = np.flatnonzero(on_path)
        offsets = np.append(0, np.searchsorted(path, segment_ends, side="right"))
        return pa.ListArray.from_arrays(offsets, ids[backpointers[path]])

    def _lattice(self, data: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the start, end, id and score of each piece match and fallback byte in ``data``."""
        is_lead_byte = data & 0xC0 != 0x80
        char_starts = np.flatnonzero(is_lead_byte).astype(np.int32)
        byte_to_char = np.cumsum(is_lead_byte, dtype=np.int32) - 1
        has_piece = data[char_starts] == _SEPARATOR
        edges = []
        for starts, ends, ids in self._trie.prefixes(data, char_starts):
            first_chars = byte_to_char[starts]
            has_piece[first_chars[byte_to_char[ends] == first_chars + 1]] = True
            edges.append((starts, ends, ids, self._scores[ids]))

        oov_offsets = np.flatnonzero(~has_piece[byte_to_char]).astype(np.int32)
        fallback_scores = np.where(
            is_lead_byte[oov_offsets], self._scores.min() - FALLBACK_PENALTY, 0
        )
        fallback_edges = (
            oov_offsets,
            oov_offsets + 1,
            self._byte_ids[data[oov_offsets]],
            fallback_scores,
        )
        return tuple(np.concatenate(parts) for parts in zip(fallback_edges, *edges))


def _is_text_piece(processor: SentencePieceProcessor, piece_id: int) -> bool:
    predicates = (
        processor.is_byte,
        processor.is_control,
        processor.is_unknown,
        processor.is_unused,
    )
    return not any(predicate(piece_id) for predicate in predicates)


def _get_surface_bytes(processor: SentencePieceProcessor, piece_id: int) -> bytes:
    piece = processor.id_to_piece(piece_id)
    if processor.is_byte(piece_id):
        return bytes([int(piece.strip("<>"), 16)])
    if processor.is_unknown(piece_id):
        return UNKNOWN_SURFACE.encode()
    return (
        b""
        if processor.is_control(piece_id)
        else piece.replace(SPACE_MARKER, " ").encode()
    )


def _compute_log_scores(scores: np.ndarray, text_piece_ids: list[int]) -> np.ndarray:
    """Return a unigram model's log scores, or estimate them from BPE ranks using Zipf's law.

    A BPE model orders its pieces by rank and stores integers instead of log probabilities.
    """
    if np.array_equal(scores, np.round(scores)):
        frequencies = 1 / np.arange(1, len(text_piece_ids) + 1)
        scores = np.zeros(len(scores))
        scores[text_piece_ids] = np.log(frequencies / frequencies.sum())
    return scores.astype(np.float32)


def _to_dense_array(values: Mapping[int, int], size: int, default: int) -> np.ndarray:
    array = np.full(size, default, np.int32)
    array[list(values)] = list(values.values())
    return array
