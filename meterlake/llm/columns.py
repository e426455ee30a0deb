"""Column expressions shared by the corpus operators. All of them run in the JVM."""

from __future__ import annotations

from collections.abc import Callable
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Words are delimited by ASCII whitespace only.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITESPACE_PATTERN = r"\s+"


def extract_words(text: Column | str) -> Column:
    """Split ``text`` into an array of words, preserving order."""
    return F.array_remove(F.split(text, WHITESPACE_PATTERN), "")


def word_count(text: Column | str) -> Column:
    """Return the number of words in ``text`` as a long, or 0 for null."""
    return F.zeroifnull(F.regexp_count(text, F.lit(WORD_PATTERN))).cast("long")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def evaluate_once(value: Column) -> Column:
    """Wrap ``value`` so that the optimizer does not inline it into downstream filters."""
    return F.explode(F.array(value))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def threshold_to_fraction(threshold: float) -> Fraction:
    """Convert a similarity threshold to a fraction, so 4/5 meets 0.8 despite float rounding."""
    if not 0 < threshold <= 1:
        raise ValueError(
            f"The threshold must be above 0 and at most 1, not {threshold}"
        )
    return Fraction(threshold).limit_denominator(10_000)


def ceil_fraction_of(fraction: Fraction, size: Column) -> Column:
    """Compute ``ceil(fraction * size)`` using integer arithmetic."""
    scaled = size.cast("long") * fraction.numerator + (fraction.denominator - 1)
    return F.call_function("div", scaled, F.lit(fraction.denominator)).cast("int")
