"""Running totals over groups too large for one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterlake.sources.storage import checkpoint_dataframe


def running_totals(
    df: DataFrame, keys: Sequence[str], order_col: str, amounts: Sequence[str]
) -> DataFrame:
    """Add ``<amount>_so_far`` and ``<amount>_total`` for each amount, per group of ``keys``.

    A plain window would sort each group in one task. Instead, rows are range-partitioned, and each
    partition is summed independently and offset by the totals of the preceding partitions. Keys and
    amounts must not be null, and ``order_col`` must be unique within a group.
    """
    # Range bounds are sampled, so checkpoint to give both branches the same partitioning.
    partitioned = checkpoint_dataframe(
        df.repartitionByRange(*keys, order_col).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    group_window = Window.partitionBy(*keys)
    preceding_ranges = group_window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        partitioned.groupBy(*keys, "_range")
        .agg(*(F.sum(amount).alias(amount) for amount in amounts))
        .select(
            *keys,
            "_range",
            *(
                F.sum(amount).over(preceding_ranges).alias(f"{amount}_before")
                for amount in amounts
            ),
            *(
                F.sum(amount).over(group_window).alias(f"{amount}_total")
                for amount in amounts
            ),
        )
    )
    within_range = (
        Window.partitionBy(*keys, "_range")
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    cumulative_sums = {
        f"{amount}_so_far": F.zeroifnull(f"{amount}_before")
        + F.sum(amount).over(within_range)
        for amount in amounts
    }
    return (
        partitioned.join(offsets, [*keys, "_range"])
        .withColumns(cumulative_sums)
        .drop("_range", *(f"{amount}_before" for amount in amounts))
    )
