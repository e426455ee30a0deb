"""Read landing files with differing schemas as a single stream of trips.

A file stream has a fixed schema, and a checkpoint has a fixed list of sources. A year is therefore
read as twelve monthly sources, each with the schema of its own file. A missing month uses an empty
placeholder source, which is replaced on the first restart after its file lands. For this reason,
streams run until they have caught up and are then restarted; see
:func:`meterlake.streaming.sinks.run_continuously`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterlake.layers.bronze import to_bronze_batches
from meterlake.layers.silver import to_silver
from meterlake.sources.deliveries import (
    DEFAULT_SERVICE,
    DEFAULT_YEAR,
    find_landing_files,
    build_monthly_file_name,
    read_landing_files,
)
from meterlake.sources.schemas import union_all


class NoLandingFilesError(FileNotFoundError):
    """The landing directory has no monthly file yet, so there is no schema to start a stream with."""


class UnexpectedLandingFileError(ValueError):
    """A landing file is not the single file expected for a month, so no source would read it."""


def arriving_bronze(
    spark: SparkSession,
    landing_dir: str,
    service: str = DEFAULT_SERVICE,
    year: int = DEFAULT_YEAR,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Return a stream of bronze rows from files that exactly match a monthly file name of ``year``.

    A month may be a directory of part files that arrive over time. ``files_per_batch`` limits the
    part files per month in each micro-batch; by default a batch reads all new files. Any other
    file that a batch load would read raises an error instead of being silently skipped.
    """
    expected_names = [
        build_monthly_file_name(service, year, month).replace("-", "_")
        for month in range(1, 13)
    ]
    landing_files = find_landing_files(spark, landing_dir, service, year)
    files_by_name = {file.name.replace("-", "_"): file for file in landing_files}
    monthly_files = [files_by_name.get(name) for name in expected_names]
    if unexpected_names := [
        file.name for file in landing_files if file not in monthly_files
    ]:
        raise UnexpectedLandingFileError(
            f"Make these parts of their month's folder: {', '.join(unexpected_names)}"
        )
    if not any(monthly_files):
        raise NoLandingFilesError(
            f"No monthly {service} file of {year} in {landing_dir}"
        )

    # By default, Spark ignores files more than a week older than the newest file it has seen.
    options = {"maxFileAge": "36500d"}
    if files_per_batch:
        options["maxFilesPerTrigger"] = str(files_per_batch)
    sources = {}
    for file, df in read_landing_files(
        spark, list(filter(None, monthly_files))
    ).items():
        reader = spark.readStream.schema(df.schema).options(**options)
        sources[file] = reader.parquet(_to_exact_glob(file.path))
    streams = to_bronze_batches(sources)
    return union_all(
        streams[file] if file else _create_empty_stream(spark, landing_dir)
        for file in monthly_files
    )


def arriving_trips(
    spark: SparkSession,
    landing_dir: str,
    service: str = DEFAULT_SERVICE,
    year: int = DEFAULT_YEAR,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Return the :func:`arriving_bronze` stream transformed to silver rows."""
    return to_silver(
        arriving_bronze(spark, landing_dir, service, year, files_per_batch)
    )


def _to_exact_glob(path: str) -> str:
    """Return a glob matching only ``path``, since a stream accepts a single file only as a glob."""
    return f"{path[:-1]}[{path[-1]}]"


def _create_empty_stream(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Create a placeholder source that stays empty because Spark ignores underscore-prefixed files."""
    return (
        spark.readStream.schema("awaited INT")
        .parquet(f"{landing_dir}/_awaited*")
        .select()
    )
