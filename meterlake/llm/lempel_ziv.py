"""Relative Lempel-Ziv parsing of one document's words against a block of reference passages."""

from __future__ import annotations

from collections.abc import Hashable, Iterator, Sequence

Span = tuple[int, int]

_FOREIGN = -1


class ReferenceBlock:
    """Passages indexed by a suffix automaton, for longest-match lookups linear in the match length.

    A passage may come from the document being parsed. Its words then match only later positions in
    that document, so a text is never reported as a duplicate of itself.
    """

    def __init__(self) -> None:
        self._edges: list[dict[Hashable, int]] = [{}]
        self._suffix = [-1]
        self._depth = [0]
        # End position of each state's earliest occurrence in the document being parsed.
        self._earliest_end = [_FOREIGN]
        self._last = 0

    def add(self, words: Sequence[bytes], own_start: int | None = None) -> None:
        """Index a passage; ``own_start`` is its word offset if it is from the document being parsed.

        Add passages from other documents first, then the document's own in offset order.
        """
        for offset, word in enumerate(words):
            self._extend(word, _FOREIGN if own_start is None else own_start + offset)
        self._extend(None, _FOREIGN)

    def longest_match(self, words: Sequence[bytes], start: int, end: int) -> int:
        """Return the exclusive end position of the longest indexed prefix of ``words[start:end]``."""
        edges = self._edges
        earliest_end = self._earliest_end
        state = 0
        for position in range(start, end):
            state = edges[state].get(words[position])
            if state is None or earliest_end[state] >= position:
                return position
        return end

    def duplicate_spans(
        self, words: Sequence[bytes], start: int, end: int, min_length: int
    ) -> Iterator[Span]:
        """Yield spans of ``words[start:end]`` that cover every match of ``min_length`` words.

        The words are factored greedily, and long enough factors are yielded as spans. A greedy
        factor can end inside another match, so windows that cross each boundary are checked too.
        """
        while start + min_length <= end:
            factor_end = self.longest_match(words, start, end)
            if factor_end - start >= min_length:
                yield start, factor_end
            first_window_start = max(start, factor_end - min_length) + 1
            for window_start in range(
                first_window_start, min(factor_end, end - min_length + 1)
            ):
                if (
                    self.longest_match(words, window_start, window_start + min_length)
                    == window_start + min_length
                ):
                    yield window_start, window_start + min_length
            start = max(factor_end, start + 1)

    def _extend(self, word: Hashable, position: int) -> None:
        edges = self._edges
        suffix_links = self._suffix
        depth = self._depth
        state = self._last
        self._last = new_state = self._new_state({}, 0, depth[state] + 1, position)
        while state >= 0 and word not in edges[state]:
            edges[state][word] = new_state
            state = suffix_links[state]
        if state < 0:
            return
        next_state = edges[state][word]
        if depth[next_state] == depth[state] + 1:
            suffix_links[new_state] = next_state
            return
        clone = self._new_state(
            edges[next_state].copy(),
            suffix_links[next_state],
            depth[state] + 1,
            self._earliest_end[next_state],
        )
        suffix_links[next_state] = suffix_links[new_state] = clone
        while state >= 0 and edges[state].get(word) == next_state:
            edges[state][word] = clone
            state = suffix_links[state]

    def _new_state(
        self,
        edges: dict[Hashable, int],
        suffix_link: int,
        depth: int,
        earliest_end: int,
    ) -> int:
        self._edges.append(edges)
        self._suffix.append(suffix_link)
        self._depth.append(depth)
        self._earliest_end.append(earliest_end)
        return len(self._edges) - 1
