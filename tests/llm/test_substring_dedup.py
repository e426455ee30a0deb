"""Test substring deduplication against a brute-force comparison of all sliding windows."""

import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from meterlake.llm.lempel_ziv import ReferenceBlock
from meterlake.llm.substring_dedup import remove_repeated_passages
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    sort_rows,
    make_documents_df,
    apply_random_edits,
    make_random_text,
    split_words,
)

short_word_lists = st.lists(st.sampled_from([b"a", b"b", b"c"]), max_size=30)


def get_sliding_windows(items, size):
    return [
        (start, tuple(items[start : start + size]))
        for start in range(len(items) - size + 1)
    ]


def brute_force_substring_dedup(rows, window_size):
    first_seen = {}
    for doc_id, text in rows:
        for start, window in (
            get_sliding_windows(split_words(text), window_size)
            if doc_id is not None
            else ()
        ):
            first_seen[window] = min(
                first_seen.get(window, (doc_id, start)), (doc_id, start)
            )
    for doc_id, text in rows:
        words, removed_indices = split_words(text), set()
        for start, window in (
            get_sliding_windows(words, window_size) if doc_id is not None else ()
        ):
            if first_seen[window] < (doc_id, start):
                removed_indices.update(range(start, start + window_size))
        retained_words = [
            word for index, word in enumerate(words) if index not in removed_indices
        ]
        yield doc_id, len(words), len(removed_indices), retained_words


def collect_dedup_results(result):
    rows = result.collect()
    return sort_rows(
        (row.doc_id, row.n_words, row.n_removed, split_words(row.text)) for row in rows
    )


@given(st.lists(short_word_lists, max_size=3), short_word_lists, st.integers(1, 5))
def test_duplicate_spans_match_windows_seen_in_reference_or_earlier_text(
    passages, words, window_size
):
    block = ReferenceBlock()
    for passage in passages:
        block.add(passage)
    block.add(words, own_start=0)
    seen = {
        window
        for passage in passages
        for _, window in get_sliding_windows(passage, window_size)
    }
    expected = set()
    for start, window in get_sliding_windows(words, window_size):
        if window in seen:
            expected.update(range(start, start + window_size))
        seen.add(window)
    spans = block.duplicate_spans(words, 0, len(words), window_size)
    assert {index for span in spans for index in range(*span)} == expected


@pytest.mark.parametrize(("size", "block_words"), [(20, 50_000), (4, 30)])
def test_matches_brute_force(spark, size, block_words):
    rng = random.Random(size)
    passage = make_random_text(rng, 700)
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            f"{make_random_text(rng, 9)}\n{apply_random_edits(rng, passage, 12)}\t{make_random_text(rng, 30)}"
            for _ in range(12)
        ),
        *(make_random_text(rng, 300, vocabulary=3) for _ in range(6)),
        *[passage] * 20,
        "ha " * 2000,
        " ".join(split_words(passage)[5 : 4 + size]),
    ]
    ids = rng.sample(range(-50, 2**40), len(texts))
    rows = [
        *zip(ids, texts),
        (ids[8], texts[8]),
        (ids[8], texts[9]),
        (None, passage),
        (-99, None),
    ]
    result = remove_repeated_passages(make_documents_df(spark, rows), size, block_words)
    assert collect_dedup_results(result) == sort_rows(
        brute_force_substring_dedup(rows, size)
    )


def test_preserves_whitespace_outside_duplicate_spans(spark):
    rows = [(1, "b c d"), (2, "a\n\nb  c\td\ne\tf"), (3, None)]
    result = (
        remove_repeated_passages(make_documents_df(spark, rows), 3)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in result] == ["b c d", "a\n\ne\tf", None]
    assert result[1].duplicate_spans == [(1, 4)]
