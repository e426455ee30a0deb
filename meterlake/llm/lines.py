"""Line splitting helpers and the sketch schema used to join similar lines.

Each distinct word in a line is hashed to a 32-bit token; words with colliding hashes remain
separate entries. A line's ``sketch`` holds the token count (``size``), the rarest tokens
(``prefix``) and two 64-bit parity bitmaps. The token space is split into two fixed halves: each
token in one half flips a bit of ``low_parity``, and each in the other a bit of ``high_parity``.
"""

from __future__ import annotations

from collections.abc import Callable
from contextlib import AbstractContextManager
from fractions import Fraction
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Takes documents, a similarity threshold and the word counter's bit count. Yields the ``key``,
# ``place`` and ``sketch`` of each non-blank line, materialized until the context exits.
Sketcher = Callable[[DataFrame, Fraction, int], AbstractContextManager[DataFrame]]

PARITY_COLUMNS = ("low_parity", "high_parity")

# Long lines share rare words by chance, so require one extra prefix match per this many words.
WORDS_PER_EXTRA_MATCH = 64

_OTHER_WHITESPACE = "\t\v\f\r"
_MAX_DOC_ID = 2**63 - 1


def document_key() -> Column:
    """Return a non-null sort key for documents."""
    position = F.coalesce(F.col("doc_id").cast("long"), F.lit(_MAX_DOC_ID))
    return F.struct(position.alias("position"), F.xxhash64("text").alias("variant"))


def lines_of(docs: DataFrame) -> DataFrame:
    """Explode documents into lines with ``place``, ``content`` and ``key`` (the content hash)."""
    lines = docs.select(document_key().alias("document"), "text").select(
        "document", F.posexplode(F.split("text", "\n")).alias("line", "content")
    )
    return lines.select(
        F.struct("document", "line").alias("place"),
        "content",
        F.xxhash64("content").alias("key"),
    )


def split_on_whitespace(line: Column) -> Column:
    """Split a line into words, keeping empty strings. A single-character split avoids a regex."""
    has_other_whitespace = reduce(or_, map(line.contains, _OTHER_WHITESPACE))
    normalized = F.regexp_replace(line, f"[{_OTHER_WHITESPACE}]", " ")
    return F.split(F.when(has_other_whitespace, normalized).otherwise(line), " ")


def extra_matches(size: Column) -> Column:
    """Return how many prefix matches beyond the first a line of ``size`` words requires."""
    return F.call_function("div", size, F.lit(WORDS_PER_EXTRA_MATCH)).cast("int")
