"""Build line sketches with built-in Spark functions, so that no Python runs on executors.

Spark evaluates array lambdas and their inputs in interpreted mode. The per-word steps therefore
apply the lambda first, so that the subsequent sorting and deduplication can use codegen.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from meterlake.llm.columns import evaluate_once, ceil_fraction_of
from meterlake.llm.lines import extra_matches, lines_of, split_on_whitespace
from meterlake.llm.staging import cached_on_disk, workspace
from meterlake.session import temporary_settings

_TOKEN_SETTINGS = {
    # Casts from long to int must truncate to the low 32 bits instead of failing on overflow.
    "spark.sql.ansi.enabled": "false",
    # Each task aggregates more counter rows than fit in the default first-level hash map.
    "spark.sql.codegen.aggregate.fastHashMap.capacityBit": "17",
}

_SLOT_BITS = 3
_COUNTERS_PER_ROW = 1 << _SLOT_BITS


@contextmanager
def sketched_in_jvm(
    docs: DataFrame, share: Fraction, counter_bits: int
) -> Iterator[DataFrame]:
    """A ``Sketcher`` that tokenizes texts once and caches the tokens for counting and sorting."""
    spark = docs.sparkSession
    with (
        temporary_settings(spark, _TOKEN_SETTINGS),
        workspace(spark) as store,
        cached_on_disk(_tokenize_lines(docs)) as tokenized,
    ):
        masks = store(_rarity_masks(tokenized, counter_bits))
        sketch = _build_sketch(
            F.col("tokens"), F.col("negatives"), F.col("masks"), counter_bits, share
        )
        # Masks are referenced once, so Spark inlines the subquery instead of copying them per row.
        with_masks = tokenized.filter(F.size("tokens") > 0).withColumn(
            "masks", masks.scalar()
        )
        yield with_masks.select("key", "place", sketch.alias("sketch"))


def _tokenize_lines(docs: DataFrame) -> DataFrame:
    """Return each line's ``place``, ``key``, ascending ``tokens`` and ``negatives`` count."""
    word_hashes = F.transform(
        split_on_whitespace(F.col("content")), lambda word: F.xxhash64(word)
    )
    distinct_hashes = F.array_remove(
        F.array_distinct(word_hashes), F.xxhash64(F.lit(""))
    )
    unsorted_tokens = distinct_hashes.cast(ArrayType(IntegerType(), containsNull=False))
    # Sort a zero sentinel in with the tokens to find the end of the negatives without a lambda.
    with_sentinel = F.sort_array(F.concat(unsorted_tokens, F.array(F.lit(0))))
    n_negative = F.array_position("marked", 0).cast("int") - 1
    low = F.slice("marked", 1, n_negative)
    high = F.slice("marked", n_negative + 2, F.size("marked"))
    return (
        lines_of(docs)
        .select("place", "key", with_sentinel.alias("marked"))
        .select(
            "place",
            "key",
            F.concat(low, high).alias("tokens"),
            n_negative.alias("negatives"),
        )
    )


def _counter_index(token: Column, counter_bits: int) -> Column:
    return F.shiftrightunsigned(token, 32 - counter_bits)


def _count_tokens(tokenized: DataFrame, counter_bits: int) -> DataFrame:
    """Return every ``counter`` with the ``count`` of tokens that map to it.

    Adjacent counters are aggregated in one row, packed two per long, to keep the hash map and the
    shuffle small. A count that overflows 32 bits can add candidates but never drops a match.
    """
    n_counters = 1 << counter_bits
    counter = _counter_index(F.col("col"), counter_bits)
    row = F.shiftright(counter, _SLOT_BITS)
    slot = counter.bitwiseAND(_COUNTERS_PER_ROW - 1)
    token_slots = tokenized.select(F.explode("tokens")).select(row, slot)
    all_rows = tokenized.sparkSession.range(max(1, n_counters // _COUNTERS_PER_ROW))
    slots = token_slots.union(all_rows.selectExpr("int(id)", "-1")).toDF("row", "slot")

    increment = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.col("slot").bitwiseAND(1) * 32
    )
    counts = []
    for pair in range(_COUNTERS_PER_ROW // 2):
        packed_counts = F.sum(
            F.when(F.shiftright("slot", 1) == pair, increment).otherwise(0)
        )
        counts += [
            packed_counts.bitwiseAND(0xFFFFFFFF),
            F.shiftrightunsigned(packed_counts, 32),
        ]
    return (
        slots.groupBy("row")
        .agg(F.array(*counts).alias("counts"))
        .select("row", F.posexplode("counts").alias("slot", "count"))
        .selectExpr(f"row * {_COUNTERS_PER_ROW} + slot AS counter", "count")
        .filter(F.col("counter") < n_counters)
    )


def _rarity_masks(tokenized: DataFrame, counter_bits: int) -> DataFrame:
    """Build a single array of XOR masks, one int per counter, that map tokens to rarity sort keys.

    Counters are ranked by how many lines contain their words. A mask replaces a token's leading
    counter bits with that rank, so distinct tokens remain distinct. Ints sort as signed values, so
    the ranks start at the most negative value.
    """
    n_counters = 1 << counter_bits
    by_count = F.sort_array(
        F.collect_list(F.col("count") * n_counters + F.col("counter"))
    )
    ranks = F.transform(
        "by_count", lambda entry, rank: entry % n_counters * n_counters + rank
    )

    def build_mask(entry: Column, counter: Column) -> Column:
        signed_rank = (entry % n_counters - n_counters // 2).cast("int")
        return F.shiftleft(signed_rank.bitwiseXOR(counter), 32 - counter_bits)

    return (
        _count_tokens(tokenized, counter_bits)
        .agg(by_count.alias("by_count"))
        .select(evaluate_once(F.sort_array(ranks)).alias("by_counter"))
        .select(F.transform("by_counter", build_mask).alias("masks"))
    )


def _build_sketch(
    tokens: Column,
    n_negative: Column,
    masks: Column,
    counter_bits: int,
    share: Fraction,
) -> Column:
    """Build a sketch from ascending ``tokens``. Negative tokens contribute to ``low_parity``."""

    def to_rarity_key(token: Column) -> Column:
        key = F.get(masks, _counter_index(token, counter_bits)).bitwiseXOR(token)
        # Non-nullable keys let Spark sort the array as primitives.
        return F.coalesce(key, F.lit(0))

    size = F.size(tokens)
    prefix_size = size - ceil_fraction_of(share, size) + 1 + extra_matches(size)
    by_rarity = F.sort_array(F.transform(tokens, to_rarity_key))
    return F.struct(
        size.alias("size"),
        F.slice(by_rarity, 1, prefix_size).alias("prefix"),
        _parity(tokens, F.lit(0), n_negative).alias("low_parity"),
        _parity(tokens, n_negative, size - n_negative).alias("high_parity"),
    )


def _parity(tokens: Column, start: Column, length: Column) -> Column:
    """Return the parity bitmap of ``length`` tokens from index ``start``; each flips one bit."""

    def flip_bit(acc: Column, token: Column) -> Column:
        return acc.bitwiseXOR(
            F.call_function("shiftleft", F.lit(1).cast("long"), token)
        )

    return F.aggregate(
        F.slice(tokens, start + 1, length), F.lit(0).cast("long"), flip_bit
    )
