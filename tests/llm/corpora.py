"""Helpers for building small synthetic test corpora."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n",
    "one",
    "naïve\xa0café 東京 😀\x0bend\x0c",
    "a\n\n\nb \x00 c\n",
)


def split_words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace only."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple], num_partitions: int = 3
) -> DataFrame:
    """Create a repartitioned DataFrame from ``(doc_id, text)`` rows."""
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table).repartition(num_partitions)


def make_random_text(rng: random.Random, num_words: int, vocabulary: int = 5000) -> str:
    """Generate ``num_words`` random words separated by spaces."""
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    """Randomly replace, insert or delete up to ``num_edits`` words in ``text``."""
    words = split_words(text)
    for _ in range(num_edits):
        position = rng.randrange(len(words) + 1)
        replacement = [f"edit{rng.randrange(10**6)}"][: rng.randrange(2)]
        words[position : position + rng.randrange(2)] = replacement
    return " ".join(words)


def sort_rows(rows: Iterable[Iterable]) -> list[tuple]:
    """Return rows as sorted tuples for order-independent comparison."""
    return sorted(map(tuple, rows), key=repr)
