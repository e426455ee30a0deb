"""File utilities built on the Hadoop FileSystem API, supporting any path that Spark can read."""

from __future__ import annotations

import json
import tempfile
import uuid
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the file and directory paths matching a glob pattern, sorted by code point."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
    )


def size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the recursive size of a directory, in bytes."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def fingerprint(spark: SparkSession, path: str) -> dict[str, int]:
    """Compute a metadata fingerprint to detect changes to a file or a directory's data files."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    pending = [fs.getFileStatus(hadoop_path)]
    part_files = []
    while pending:
        status = pending.pop()
        if status.isDirectory():
            children = fs.listStatus(status.getPath())
            pending += [
                child for child in children if child.getPath().getName()[0] not in "._"
            ]
        else:
            name = status.getPath().getName()
            part_files.append((name, status.getLen(), status.getModificationTime()))
    return {
        "parts": len(part_files),
        "bytes": sum(size for _, size, _ in part_files),
        "modified_millis": max((mtime for *_, mtime in part_files), default=0),
        "listing_crc": zlib.crc32(repr(sorted(part_files)).encode()),
    }


def as_uri(spark: SparkSession, path: str) -> str:
    """Normalize ``path`` to a fully qualified, escaped URI."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toString().replace(":///", ":/", 1)


def read_json_record(spark: SparkSession, path: str) -> dict[str, Any]:
    """Read a small JSON file written by :func:`write_record`."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


def write_record(spark: SparkSession, path: str, record: dict[str, Any]) -> None:
    """Write a small JSON file atomically by writing a hidden temporary file and renaming it."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    hadoop = spark._jvm.org.apache.hadoop.fs
    temp_path = hadoop.Path(hadoop_path.getParent(), f".draft-{uuid.uuid4().hex}")
    stream = fs.create(temp_path)
    try:
        stream.write(json.dumps(record).encode())
    finally:
        stream.close()
    options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    options[0] = hadoop.Options.Rename.OVERWRITE
    hadoop.FileUtil.rename(fs, temp_path, hadoop_path, options)


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or directory. Raise ``OSError`` if ``new_path`` exists or the rename fails."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if exists(spark, new_path) or not fs.rename(
        hadoop_path, _resolve_hadoop_path(spark, new_path)[1]
    ):
        raise OSError(f"Could not rename {path} to {new_path}")


def create_scratch_dir(spark: SparkSession) -> str:
    """Create a directory accessible to all executors. It is deleted when the application exits."""
    path = f"{_get_checkpoint_dir(spark)}/meterlake-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


@contextmanager
def temporary_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a directory from :func:`create_scratch_dir` and delete it after the ``with`` block."""
    path = create_scratch_dir(spark)
    try:
        yield path
    finally:
        fs, hadoop_path = _resolve_hadoop_path(spark, path)
        fs.delete(hadoop_path, True)


def checkpoint_dataframe(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage so the result survives executor loss."""
    _get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def _get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``; only a local session may do without one."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir is None:
        if not is_local_mode(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="meterlake-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session is in local mode, where tasks run as threads in the driver."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
