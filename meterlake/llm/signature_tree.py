"""A tree of OR-combined token bitmaps for finding similar pairs of sets within a tile."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np


@dataclass(slots=True)
class _Node:
    bitmap: int
    min_size: int
    max_size: int
    # Maximum number of bitmap tokens in any single set in this subtree.
    max_tokens: int
    # Index of a representative set if the subtree is known to be in one group. Leaves always are.
    member: int | None
    children: tuple[_Node, ...] = ()
    leaves: int = 1


class SignatureTree:
    """A binary tree of sets, indexed from 0, whose nodes summarise subtree tokens and set sizes.

    Every token shared by at least two sets gets its own bit. The intersection of two nodes' bitmaps
    therefore gives an upper bound on the overlap of any pair below them, exact for two leaves.
    """

    def __init__(
        self,
        tokens: np.ndarray,
        counts: np.ndarray,
        sizes: np.ndarray,
        threshold: Fraction,
    ) -> None:
        """Build the tree from a flat ``tokens`` array and per-set ``counts`` (each at least 1).

        ``sizes`` may exceed ``counts`` when tokens known to be unique to a set are omitted.
        """
        self._top = threshold.numerator
        self._bottom = threshold.denominator
        _, token_ids, frequencies = np.unique(
            tokens, return_inverse=True, return_counts=True
        )
        is_shared = frequencies > 1
        bit_positions = np.cumsum(is_shared) - 1
        n_bits = np.count_nonzero(is_shared)
        starts = np.cumsum(counts) - counts

        leaves = []
        for member, (ids, size) in enumerate(
            zip(np.split(token_ids, starts[1:]), sizes.tolist())
        ):
            bits = np.zeros(n_bits, bool)
            bits[bit_positions[ids[is_shared[ids]]]] = True
            bitmap = int.from_bytes(np.packbits(bits).tobytes(), "big")
            leaves.append(_Node(bitmap, size, size, bitmap.bit_count(), member))

        mean_frequencies = np.add.reduceat(frequencies[token_ids], starts) / sizes
        self._most_typical = leaves[np.argmax(mean_frequencies)]
        # Bits are in hash order, so this sorts by MinHash and clusters similar sets.
        self._root = _merge_nodes(sorted(leaves, key=lambda leaf: leaf.bitmap))

    def similar_pairs(self) -> Iterator[tuple[int, int, int]]:
        """Yield both set indices and the overlap for each pair meeting the Jaccard threshold."""
        return self._traverse(self._root, self._root, None)

    def merge_groups(self, groups: Sequence[int]) -> list[int]:
        """Merge groups of similar sets; each set gets its connected component's smallest label.

        Nodes already in the same group are skipped, so a cluster of near-duplicates costs one
        comparison per member rather than per pair. To merge such clusters early, the set with the
        highest mean token frequency is compared first.
        """
        union_find = _UnionFind(groups)
        for start_node in (self._most_typical, self._root):
            for first, second, _ in self._traverse(start_node, self._root, union_find):
                union_find.join(first, second)
        return [union_find.label(member) for member in range(len(groups))]

    def _traverse(
        self, first: _Node, second: _Node, union_find: _UnionFind | None
    ) -> Iterator[tuple[int, int, int]]:
        stack = [(first, second)]
        while stack:
            first, second = stack.pop()
            if first is second:
                if first.children:
                    left, right = first.children
                    stack += [(left, right), (right, right), (left, left)]
                continue
            overlap = self._possible_overlap(first, second)
            if not overlap or (
                union_find is not None and union_find.hold_together(first, second)
            ):
                continue
            if first.leaves < second.leaves:
                first, second = second, first
            if first.children:
                stack += [(child, second) for child in first.children]
            else:
                yield first.member, second.member, overlap

    def _possible_overlap(self, first: _Node, second: _Node) -> int:
        """Return an upper bound on pairwise overlap, or 0 if no pair can meet the threshold."""
        numer, denom = self._top, self._bottom
        smaller = min(first.max_size, second.max_size)
        larger = max(first.min_size, second.min_size)
        if smaller * denom < larger * numer:
            return 0
        n_shared_bits = (first.bitmap & second.bitmap).bit_count()
        overlap = min(n_shared_bits, first.max_tokens, second.max_tokens)
        meets_threshold = (
            overlap * (numer + denom) >= (first.min_size + second.min_size) * numer
        )
        return overlap if meets_threshold else 0


class _UnionFind:
    """Union-find over the group labels of the sets."""

    def __init__(self, labels: Sequence[int]) -> None:
        self._labels = labels
        self._parent = {label: label for label in labels}

    def label(self, member: int) -> int:
        parent, label = self._parent, self._labels[member]
        while parent[label] != label:
            parent[label] = parent[parent[label]]
            label = parent[label]
        return label

    def join(self, first: int, second: int) -> None:
        smaller, larger = sorted((self.label(first), self.label(second)))
        self._parent[larger] = smaller

    def hold_together(self, first: _Node, second: _Node) -> bool:
        """Return whether all sets in both subtrees are known to be in the same group."""
        for node in (first, second):
            if node.member is None and self._same(*node.children):
                node.member = node.children[0].member
        return self._same(first, second)

    def _same(self, first: _Node, second: _Node) -> bool:
        both_known = first.member is not None and second.member is not None
        return both_known and self.label(first.member) == self.label(second.member)


def _merge_nodes(nodes: Sequence[_Node]) -> _Node:
    if len(nodes) == 1:
        return nodes[0]
    middle = len(nodes) // 2
    left = _merge_nodes(nodes[:middle])
    right = _merge_nodes(nodes[middle:])
    return _Node(
        bitmap=left.bitmap | right.bitmap,
        min_size=min(left.min_size, right.min_size),
        max_size=max(left.max_size, right.max_size),
        max_tokens=max(left.max_tokens, right.max_tokens),
        member=None,
        children=(left, right),
        leaves=len(nodes),
    )
