"""Substring deduplication across a corpus using relative Lempel-Ziv parsing.

A document's reference is all the text that precedes it. Parsing against the full reference would be
quadratic, but only passages that share an n-gram with the document can yield a long factor, so:

1. a corpus-wide n-gram index identifies earlier candidate passages for each document;
2. those passages are extracted from their source documents and joined to that document;
3. the document is factorized against them, block by block, and long factors are removed.

Fingerprints are only used to select candidates. Removal is based on exact word matches.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.llm.batches import as_bytes, with_computed_columns
from meterlake.llm.columns import let, unique_column_name, extract_words
from meterlake.llm.lempel_ziv import ReferenceBlock, Span
from meterlake.llm.repeats import Occurrences, link_repeated_occurrences
from meterlake.llm.staging import stored, workspace
from meterlake.llm.words import Words

Passage = dict[str, Any]

# Bucket size in words. Each passage covers the n-grams that start in one bucket.
STRETCH_WORDS = 512

# Number of reference words indexed per block; the index uses about 500 bytes per word.
BLOCK_WORDS = 50_000

_BYTES_PER_WORD = 6
_WORD_AND_GAP = re.compile(rb"\s*\S+\s*")
_RESULT_SCHEMA = "text string, n_words long, n_removed long, duplicate_spans array<struct<start: int, end: int>>"


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 20, block_words: int = BLOCK_WORDS
) -> DataFrame:
    """Remove every word covered by a ``min_words``-word n-gram that has an earlier occurrence.

    An occurrence is earlier if it has a smaller ``doc_id``, or the same id and a smaller start
    offset. Matching uses the input text, so a passage is removed even if its first occurrence is
    also removed.

    Returns each row of ``docs`` with ``text`` deduplicated (remaining whitespace is preserved),
    plus ``n_words``, ``n_removed`` and ``duplicate_spans`` (half-open ranges of input word
    offsets). Existing columns with these names are replaced; all others are preserved.

    Null text has zero words and stays null. Rows with a null ``doc_id`` cannot be ordered, so their
    text is unchanged and never used as a reference. Duplicate rows get the same result. Memory per
    task is bounded by the longest document and ``block_words``, which does not affect the result.
    """
    if min_words < 1:
        raise ValueError(f"min_words must be at least 1, not {min_words}")
    texts = docs.select(F.col("doc_id").cast("long"), "text").dropna()
    with workspace(docs.sparkSession) as store:
        passages = stored(
            _extract_passages(texts, store(_build_passage_requests(texts, min_words)))
        )

    join_key = unique_column_name(docs, "reader")
    reference_col = unique_column_name(docs, "reference")
    passages_by_doc = passages.groupBy(F.col("reader").alias(join_key)).agg(
        F.collect_set("passage").alias(reference_col)
    )
    parse_batch = partial(_parse_texts, min_words=min_words, block_words=block_words)
    joined = docs.join(passages_by_doc, F.col("doc_id") == F.col(join_key), "left")
    parsed = with_computed_columns(
        joined, [F.col("text"), F.col(reference_col)], _RESULT_SCHEMA, parse_batch
    )
    return parsed.drop(join_key, reference_col)


def _build_passage_requests(texts: DataFrame, min_words: int) -> DataFrame:
    """Return one request per candidate duplicate passage.

    Words ``start`` to ``end`` of the target document (``reader``) may match the same range, offset
    by ``shift``, in the source document (``doc_id``).
    """

    def extract_ngrams(batch: pa.RecordBatch) -> Occurrences:
        ngrams = Words(as_bytes(batch["text"])).ngrams(min_words)
        return ngrams.fingerprint, batch["doc_id"].to_numpy()[ngrams.row], ngrams.start

    total_bytes = texts.agg(F.zeroifnull(F.sum(F.octet_length("text")))).first()[0]
    return (
        link_repeated_occurrences(texts, extract_ngrams, total_bytes // _BYTES_PER_WORD)
        .groupBy(
            F.col("earlier_owner").alias("doc_id"),
            F.col("owner").alias("reader"),
            (F.col("earlier_start") - F.col("start")).cast("int").alias("shift"),
            F.floor(F.col("start") / STRETCH_WORDS).alias("stretch"),
        )
        .agg(
            F.min("start").cast("int").alias("start"),
            (F.max("start") + min_words).cast("int").alias("end"),
        )
        .drop("stretch")
    )


def _extract_passages(texts: DataFrame, requests: DataFrame) -> DataFrame:
    """Extract the requested passages, splitting each source document into words only once."""

    def build_passage(words: Column, request: Column) -> Column:
        source_start = request["start"] + request["shift"]
        # Avoid F.slice, which would copy the entire word array for every request.
        indices = F.sequence(source_start, request["end"] + request["shift"] - 1)
        passage_words = F.transform(indices, lambda index: F.get(words, index))
        passage = F.struct(
            request["start"].alias("start"),
            request["end"].alias("end"),
            F.when(request["reader"] == F.col("doc_id"), source_start).alias(
                "own_start"
            ),
            F.array_join(passage_words, " ").cast("binary").alias("words"),
        )
        return F.struct(request["reader"].alias("reader"), passage.alias("passage"))

    # Repeated occurrences are chained, so a source document's length bounds its request count.
    requests_by_source = requests.groupBy("doc_id").agg(
        F.collect_list(F.struct("reader", "shift", "start", "end")).alias("requests")
    )
    passages = let(
        extract_words("text"),
        lambda words: F.transform(
            "requests", lambda request: build_passage(words, request)
        ),
    )
    return texts.join(requests_by_source, "doc_id").select(F.inline(passages))


def _parse_texts(
    texts: pa.Array, references: pa.Array, min_words: int, block_words: int
) -> dict[str, list]:
    deduplicated_texts = []
    word_counts = []
    all_spans = []
    for text, passages in zip(
        texts.cast(pa.large_binary()).to_pylist(), references.to_pylist()
    ):
        words = (text or b"").split()
        spans = _find_duplicate_spans(words, passages or [], min_words, block_words)
        deduplicated_texts.append(_remove_spans(text, spans) if spans else text)
        word_counts.append(len(words))
        all_spans.append(spans)
    return {
        "text": pa.array(deduplicated_texts, pa.binary()).view(pa.string()),
        "n_words": word_counts,
        "n_removed": [sum(end - start for start, end in spans) for spans in all_spans],
        "duplicate_spans": all_spans,
    }


def _find_duplicate_spans(
    words: list[bytes], passages: list[Passage], min_words: int, block_words: int
) -> list[Span]:
    """Factorize ``words`` against each passage block and merge overlapping or adjacent spans."""
    spans: list[Span] = []
    for group in _group_into_blocks(passages, block_words):
        block = ReferenceBlock()
        for passage in sorted(group, key=_passage_sort_key):
            block.add(passage["words"].split(), passage["own_start"])
        end = min(len(words), max(passage["end"] for passage in group))
        spans.extend(block.duplicate_spans(words, group[0]["start"], end, min_words))

    merged: list[Span] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(end, merged[-1][1])
        else:
            merged.append((start, end))
    return merged


def _group_into_blocks(
    passages: list[Passage], block_words: int
) -> Iterator[list[Passage]]:
    """Group passages by target offset so that each block parses only part of the document."""
    group, word_count = [], 0
    for passage in sorted(passages, key=lambda passage: passage["start"]):
        group.append(passage)
        word_count += passage["end"] - passage["start"]
        if word_count >= block_words:
            yield group
            group, word_count = [], 0
    if group:
        yield group


def _passage_sort_key(passage: Passage) -> int:
    return -1 if passage["own_start"] is None else passage["own_start"]


def _remove_spans(text: bytes, spans: list[Span]) -> bytes:
    tokens = _WORD_AND_GAP.findall(text)
    for start, end in spans:
        tokens[start:end] = [b""] * (end - start)
    return b"".join(tokens)
