"""A fixed-size, single-hash Bloom filter for dropping non-matching rows before a shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.sources.storage import checkpoint_dataframe

# 2 MB per executor, with a 6% false positive rate at one million members.
BITMAP_WORDS = 1 << 18


def bitmap_might_contain(
    hash_col: Column, members: DataFrame, num_words: int = BITMAP_WORDS
) -> Column:
    """Return whether the 64-bit hash ``hash_col`` might be in the single column of ``members``.

    Each member sets one bit in an array of ``num_words`` longs. Bit collisions cause false
    positives, so rows that pass still need an exact check. More members raise the false positive
    rate, but never grow the bitmap or cause false negatives. Hashes must not be null.
    """

    def word_index(value: Column) -> Column:
        return F.pmod(F.shiftright(value, 6), F.lit(num_words)).cast("int")

    def bit_mask(value: Column) -> Column:
        return F.call_function(
            "shiftleft", F.lit(1).cast("long"), value.bitwiseAND(63).cast("int")
        )

    zero_words = members.sparkSession.range(num_words).selectExpr(
        "int(id) AS word", "0L AS bits"
    )
    bitmap = (
        zero_words.union(
            members.toDF("hash").select(
                word_index(F.col("hash")), bit_mask(F.col("hash"))
            )
        )
        .groupBy("word")
        .agg(F.bit_or("bits").alias("bits"))
        .agg(
            F.sort_array(F.collect_list(F.struct("word", "bits")))["bits"].alias(
                "bitmap"
            )
        )
    )
    return (
        F.get(checkpoint_dataframe(bitmap).scalar(), word_index(hash_col)).bitwiseAND(
            bit_mask(hash_col)
        )
        != 0
    )
