"""Streaming sinks that recover from a failure at any point without losing or duplicating data."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from time import sleep

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from meterlake.operators.upsert import merge_into
from meterlake.session import temporary_settings
from meterlake.sources.lake import Lake
from meterlake.sources.storage import temporary_folder
from meterlake.sources.tables import VersionedTable, unsorted_writes
from meterlake.streaming.arrivals import NoLandingFilesError

log = logging.getLogger(__name__)

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


@contextmanager
def evaluated_once(batch: DataFrame) -> Iterator[DataFrame]:
    """Materialize a micro-batch to temporary files so a sink can reuse it without recomputation."""
    with temporary_folder(batch.sparkSession) as temp_dir:
        batch.write.parquet(f"{temp_dir}/batch")
        yield batch.sparkSession.read.schema(batch.schema).parquet(f"{temp_dir}/batch")


def build_upsert_writer(
    table: VersionedTable, aggregates: DataFrame, keys: Sequence[str]
) -> DataStreamWriter:
    """Build a writer that upserts the updated rows of a streaming aggregation into ``table``.

    Each row holds the full aggregate values for its key rather than a delta, so replaying a
    micro-batch after a failure is idempotent.
    """

    def upsert_batch(updates: DataFrame, batch_id: int) -> None:
        version = merge_into(table, updates, keys)
        log.info("Batch %d is version %d of %s", batch_id, version, table.path)

    return aggregates.writeStream.outputMode("update").foreachBatch(upsert_batch)


def run_streams_until_caught_up(
    lake: Lake,
    writers: Mapping[str, DataStreamWriter],
    state_partitions: int | None = None,
) -> None:
    """Run named streams concurrently from their checkpoints until all available input is consumed.

    The number of state partitions is fixed on the first start, and each one commits a file per
    batch. ``state_partitions`` caps it so that a small state store does not inherit the thousands
    of shuffle partitions used on a large cluster.
    """
    settings = {}
    if state_partitions and state_partitions < int(
        lake.spark.conf.get(_SHUFFLE_PARTITIONS_KEY)
    ):
        settings[_SHUFFLE_PARTITIONS_KEY] = str(state_partitions)
    queries = []
    try:
        for name, writer in writers.items():
            checkpointed_writer = writer.option(
                "checkpointLocation", lake.stream_checkpoint(name)
            )
            # A stream keeps the settings it was started with.
            with temporary_settings(lake.spark, settings), unsorted_writes(lake.spark):
                queries.append(checkpointed_writer.trigger(availableNow=True).start())
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


def run_continuously(job: Callable[[], object], poll_interval_seconds: float) -> None:
    """Run a streaming job in a loop to ingest files as they land.

    Each restart lists the landing directory again and picks up new months with their schemas.
    """
    while True:
        try:
            job()
        except NoLandingFilesError as exc:
            log.info("%s", exc)
        sleep(poll_interval_seconds)
