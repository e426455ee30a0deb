"""Parquet or ORC tables with a commit marker that distinguishes them from partial writes.

All data is written and overwritten by Spark's built-in writers. A table adds one small metadata
file, written last, that marks the write as complete.
"""

from __future__ import annotations

from collections.abc import Collection
from contextlib import AbstractContextManager
from dataclasses import dataclass, replace
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from meterlake.session import temporary_settings, filter_unset_settings
from meterlake.sources import storage
from meterlake.sources.schemas import (
    conform_to_schema,
    merge_schemas,
    create_single_row_df,
    quoted,
)

# Exceeds the number of partitions in one year, which is the most a task writes to.
OPEN_FILES_PER_TASK = 16

DEFAULT_FORMAT = "parquet"

# Placeholder that Spark uses in directory names for an empty partition value.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def unsorted_writes(spark: SparkSession) -> AbstractContextManager[None]:
    """Enable concurrent output writers, so partitioned writes keep one file open per partition.

    By default each task sorts its rows by partition first, which spills a full input split to disk.
    """
    writer_conf = {"spark.sql.maxConcurrentOutputFileWriters": str(OPEN_FILES_PER_TASK)}
    return temporary_settings(spark, filter_unset_settings(spark, writer_conf))


class TableNotFoundError(FileNotFoundError):
    """The table was never written, or its first write did not finish."""


@dataclass(frozen=True)
class Table:
    """A directory of data files and their schema, optionally partitioned by string columns.

    Reading with the stored schema keeps a month partition such as '01' a string, fills columns added
    later with nulls in older files, and avoids reading footers for schema inference. ``hidden`` lists
    partition columns that are only used for the physical layout and are excluded from :meth:`read`.
    """

    spark: SparkSession
    path: str
    partition_by: tuple[str, ...] = ()
    hidden: tuple[str, ...] = ()
    format: str = DEFAULT_FORMAT

    def exists(self) -> bool:
        """Return whether the table has a committed write."""
        return storage.exists(self.spark, self._schema_path)

    def schema(self) -> StructType:
        """Return the stored schema, which covers all columns written so far."""
        if not self.exists():
            raise TableNotFoundError(
                f"No finished table at {self.path}; run the job that builds it"
            )
        return StructType.fromJson(
            storage.read_json_record(self.spark, self._schema_path)
        )

    def read(self, only: Collection[str] | None = None) -> DataFrame:
        """Read the table, with columns in the order they were written.

        ``only`` prunes by values of the first partition column; other partitions' files are not listed.
        """
        schema = self.schema()
        # Empty strings and nulls share a directory name, and partition values here are never null.
        select_exprs = [
            (
                f"coalesce({name}, '') AS {name}"
                if name in self.partition_by
                else quoted(name)
            )
            for name in schema.names
            if name not in self.hidden
        ]
        reader = self.spark.read.schema(schema).format(self.format)
        if only is None:
            df = reader.load(self.path)
        elif partition_dirs := [
            path for (value,), path in self.partitions(1).items() if value in only
        ]:
            df = reader.option("basePath", self.path).load(partition_dirs)
        else:
            df = conform_to_schema(create_single_row_df(self.spark), schema).limit(0)
        return df.selectExpr(*select_exprs)

    def partitions(self, depth: int) -> dict[tuple[str, ...], str]:
        """Map the values of the first ``depth`` partition columns to their directories."""

        def parse_partition_values(path: str) -> tuple[str, ...]:
            segments = unquote(path.replace(_HIVE_DEFAULT_PARTITION, "")).split("/")[
                -depth:
            ]
            return tuple(segment.partition("=")[2] for segment in segments)

        pattern = "/".join(f"{name}=*" for name in self.partition_by[:depth])
        partition_dirs = storage.glob_paths(self.spark, f"{self.path}/{pattern}")
        return {parse_partition_values(path): path for path in partition_dirs}

    def overwrite(self, df: DataFrame, max_rows_per_file: int | None = None) -> None:
        """Overwrite the whole table. It is unavailable to readers until the write completes."""
        self._write(df, "static", max_rows_per_file)
        self._record_schema(df)

    def replace_partitions(
        self, df: DataFrame, max_rows_per_file: int | None = None
    ) -> None:
        """Overwrite or add the partitions present in ``df``, adding any new columns to the schema.

        The write is idempotent and leaves other partitions untouched. Old files remain until all
        new ones are written, so ``df`` may be read from this table. In that case, call
        :meth:`recover` before reading.
        """
        if self.exists():
            self._write(self._admit_columns(df), "dynamic", max_rows_per_file)
        else:
            self.overwrite(df, max_rows_per_file)

    def recover(self) -> None:
        """Restore missing partitions from the staging directory of an interrupted overwrite.

        Spark deletes the old directory before renaming the staged one, and may crash in between.
        """
        for marker in storage.glob_paths(
            self.spark, f"{self.path}/.spark-staging-*/_SUCCESS"
        ):
            staging_table = replace(self, path=marker.removesuffix("/_SUCCESS"))
            for staged_dir in staging_table.partitions(len(self.partition_by)).values():
                target_dir = self.path + staged_dir.removeprefix(staging_table.path)
                if not storage.exists(self.spark, target_dir):
                    storage.rename(self.spark, staged_dir, target_dir)

    def empty_partition(self, **partition: str) -> None:
        """Truncate one partition, which :meth:`replace_partitions` cannot do."""
        subdir = "/".join(
            f"{name}={partition[name] or _HIVE_DEFAULT_PARTITION}"
            for name in self.partition_by
        )
        empty_df = (
            conform_to_schema(create_single_row_df(self.spark), self.schema())
            .drop(*self.partition_by)
            .limit(0)
        )
        empty_df.write.mode("overwrite").save(f"{self.path}/{subdir}", self.format)

    def append_stream(self, df: DataFrame) -> DataStreamWriter:
        """Return an exactly-once append writer for ``df``, adding any new columns to the schema.

        Spark's file sink tracks committed files in its own metadata log, which :meth:`read` uses.
        A table written by this sink must not be written to in any other way.
        """
        writer = (
            self._admit_columns(df)
            .writeStream.format(self.format)
            .option("path", self.path)
        )
        return writer.partitionBy(*self.partition_by)

    def _admit_columns(self, df: DataFrame) -> DataFrame:
        """Evolve the stored schema before writing data, so a crash cannot hide new columns."""
        if self.exists():
            df = conform_to_schema(df, merge_schemas([self.schema(), df.schema]))
        self._record_schema(df)
        return df

    def _write(
        self, df: DataFrame, overwrite_mode: str, max_rows_per_file: int | None
    ) -> None:
        size_options = (
            {"maxRecordsPerFile": max_rows_per_file} if max_rows_per_file else {}
        )
        writer = df.write.mode("overwrite").options(
            partitionOverwriteMode=overwrite_mode, **size_options
        )
        with unsorted_writes(df.sparkSession):
            writer.partitionBy(*self.partition_by).save(self.path, self.format)

    def _record_schema(self, df: DataFrame) -> None:
        storage.write_record(self.spark, self._schema_path, df.schema.jsonValue())

    @property
    def _schema_path(self) -> str:
        return f"{self.path}/_schema.json"


@dataclass(frozen=True)
class VersionedTable:
    """A table that writes each version to a separate directory and publishes it once complete.

    Versions rotate through a fixed set of directories: the current version, ``history`` readable
    earlier versions, and one for staging. A job can therefore rebuild a table from itself, and an
    interrupted write leaves the current version intact. Assumes a single writer at a time.
    """

    spark: SparkSession
    path: str
    partition_by: tuple[str, ...] = ()
    history: int = 0
    hidden: tuple[str, ...] = ()
    format: str = DEFAULT_FORMAT

    def versions(self) -> list[int]:
        """Return the readable versions, oldest first. Version numbers start at 1."""
        markers = storage.glob_paths(self.spark, f"{self.path}/copy-*/_version-*")
        published = sorted(int(marker.rpartition("-")[2]) for marker in markers)
        return published[-(self.history + 1) :]

    def exists(self) -> bool:
        """Return whether any version has been published."""
        return bool(self.versions())

    def current(self) -> Table:
        """Return the table backing the latest version, for partition-level updates."""
        versions = self.versions()
        if not versions:
            raise TableNotFoundError(
                f"No finished table at {self.path}; run the job that builds it"
            )
        return self._copy(versions[-1])

    def draft(self) -> Table:
        """Return the staging table for the next version, which is not visible to readers."""
        return self._copy(self._next_version())

    def read(self, version: int | None = None) -> DataFrame:
        """Read the given version, or the latest by default."""
        if version is None:
            return self.current().read()
        if version not in self.versions():
            raise TableNotFoundError(
                f"{self.path} has versions {self.versions()}, not {version}"
            )
        return self._copy(version).read()

    def overwrite(self, df: DataFrame, max_rows_per_file: int | None = None) -> int:
        """Publish ``df`` as the next version and return its number."""
        version = self._next_version()
        table = self._copy(version)
        table.overwrite(df, max_rows_per_file)
        storage.write_record(
            self.spark, f"{table.path}/_version-{version}", {"version": version}
        )
        return version

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite partitions of the latest version, or publish ``df`` as the first version."""
        if self.exists():
            self.current().replace_partitions(df)
        else:
            self.overwrite(df)

    def _next_version(self) -> int:
        return max(self.versions(), default=0) + 1

    def _copy(self, version: int) -> Table:
        version_dir = f"{self.path}/copy-{version % (self.history + 2)}"
        return Table(
            self.spark, version_dir, self.partition_by, self.hidden, self.format
        )
