"""Declarative column-level data quality tests, evaluated together."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.sources.schemas import union_all


class ExpectationsFailed(RuntimeError):
    """Raised when at least one data quality test fails."""


@dataclass(frozen=True)
class NotNull:
    """Fails for each row in which the column is null. NaN is not null."""

    name: ClassVar[str] = "not_null"
    column: str

    def violation(self) -> Column:
        """Return a condition that is true for failing rows."""
        return F.isnull(self.column)


@dataclass(frozen=True)
class AcceptedValues:
    """Fails for each row whose non-null value is not in ``values``."""

    name: ClassVar[str] = "accepted_values"
    column: str
    values: tuple[object, ...]

    def violation(self) -> Column:
        """Return a condition that is true for failing rows."""
        return ~F.col(self.column).isin(*self.values)


@dataclass(frozen=True)
class Relationship:
    """Fails for each row whose non-null value is missing from ``parent_column`` of ``parent``."""

    name: ClassVar[str] = "relationships"
    column: str
    parent: DataFrame
    parent_column: str


@dataclass(frozen=True)
class Unique:
    """Fails once for each non-null value that occurs in more than one row."""

    name: ClassVar[str] = "unique"
    column: str


Expectation = NotNull | AcceptedValues | Relationship | Unique


def evaluate(
    df: DataFrame, expectations: Sequence[Expectation], weight: Column | int = 1
) -> DataFrame:
    """Return one row per expectation: ``test_name, column_name, rows_tested, failures, passed``.

    Each :class:`Unique` scans its own column, and a :class:`NotNull` on that column reuses the
    scan. All other tests share one scan. If ``df`` is pre-aggregated, ``weight`` gives the number
    of source rows that each row represents.
    """
    key_tests = {test.column: [] for test in expectations if isinstance(test, Unique)}
    row_tests = []
    for test in expectations:
        if isinstance(test, Unique | NotNull) and test.column in key_tests:
            key_tests[test.column].append(test)
        else:
            row_tests.append(test)
    results = [
        _evaluate_uniqueness_tests(df, tests, F.lit(weight))
        for tests in key_tests.values()
    ]
    if row_tests:
        results.append(_evaluate_row_tests(df, row_tests, F.lit(weight)))
    return union_all(results).withColumn("passed", F.expr("failures = 0"))


def enforce(results: DataFrame) -> None:
    """Raise :class:`ExpectationsFailed` if any result from :func:`evaluate` did not pass."""
    failures = [
        f"{result.test_name}({result.column_name}): {result.failures} failures"
        for result in results.collect()
        if not result.passed
    ]
    if failures:
        raise ExpectationsFailed("; ".join(failures))


def _evaluate_uniqueness_tests(
    df: DataFrame, tests: Sequence[Expectation], weight: Column
) -> DataFrame:
    """Evaluate one column's unique and not-null tests from a single set of value counts."""
    counts = df.groupBy(F.col(tests[0].column).alias("value")).agg(
        F.sum(weight).alias("rows")
    )
    failure_exprs = {
        Unique.name: "IF(value IS NOT NULL AND rows > 1, 1, 0)",
        NotNull.name: "IF(value IS NULL, rows, 0)",
    }
    columns = {
        f"failures_{i}": F.expr(failure_exprs[test.name])
        for i, test in enumerate(tests)
    }
    return _aggregate_test_results(counts.withColumns(columns), tests)


def _evaluate_row_tests(
    df: DataFrame, tests: Sequence[Expectation], weight: Column
) -> DataFrame:
    """Evaluate row-level tests, pre-aggregating by foreign keys so hot keys do not skew joins."""
    relationship_tests = {
        i: test for i, test in enumerate(tests) if isinstance(test, Relationship)
    }
    foreign_keys = [
        F.col(test.column).alias(f"key_{i}") for i, test in relationship_tests.items()
    ]
    violations = [
        F.sum(F.when(test.violation(), weight)).alias(f"failures_{i}")
        for i, test in enumerate(tests)
        if i not in relationship_tests
    ]
    counts = df.groupBy(*foreign_keys).agg(F.sum(weight).alias("rows"), *violations)
    for i, test in relationship_tests.items():
        parent_keys = test.parent.select(
            F.col(test.parent_column).alias(f"known_{i}")
        ).distinct()
        counts = counts.join(
            parent_keys, F.expr(f"key_{i} = known_{i}"), "left"
        ).withColumn(
            f"failures_{i}",
            F.expr(f"IF(key_{i} IS NOT NULL AND known_{i} IS NULL, rows, 0)"),
        )
    return _aggregate_test_results(counts, tests)


def _aggregate_test_results(
    counts: DataFrame, tests: Sequence[Expectation]
) -> DataFrame:
    """Sum ``rows`` and each test's ``failures_<index>`` into one result row per test."""
    result_structs = (
        F.struct(
            F.lit(test.name).alias("test_name"),
            F.lit(test.column).alias("column_name"),
            F.zeroifnull(F.sum("rows")).alias("rows_tested"),
            F.zeroifnull(F.sum(f"failures_{i}")).alias("failures"),
        )
        for i, test in enumerate(tests)
    )
    return counts.agg(F.array(*result_structs).alias("outcomes")).select(
        F.inline("outcomes")
    )
