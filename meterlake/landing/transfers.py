"""List the files in the landing area and download missing ones.

Both operations run on executors, using Arrow's file systems (local, HDFS, S3, GCS), because a
landing area may have millions of folders. Spark's built-in file listing is unsuitable: it is
collected on the driver and skips empty files, which this listing needs to detect.
"""

from __future__ import annotations

import shutil
import uuid
from collections.abc import Iterator
from http.client import HTTPException
from urllib.request import urlopen

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.errors import PySparkTypeError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type
from pyspark.sql.types import StructType

from meterlake.sources.schemas import create_single_row_df, union_all
from meterlake.sources.storage import checkpoint_dataframe

# Limit concurrent downloads to avoid overloading the publisher's server.
MAX_DOWNLOADS = 8
DOWNLOAD_TIMEOUT_SECONDS = 60

_ENTRY_SCHEMA = pa.schema({"path": pa.string(), "is_folder": pa.bool_()})
_LISTING_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "size_bytes": pa.int64(),
        "modified_at": pa.timestamp("us"),
        "file_schema": pa.list_(pa.struct({"name": pa.string(), "dtype": pa.string()})),
    }
)
_FETCH_RESULT_SCHEMA = pa.schema(
    {"folder": pa.string(), "file_name": pa.string(), "error": pa.string()}
)


def build_file_listing(spark: SparkSession, root: str) -> DataFrame:
    """Recursively list the files under ``root``, an absolute path or a URI. Timestamps are in UTC.

    Folders are traversed breadth-first, then the files are repartitioned evenly across tasks to
    read their footers. A folder named ``*.parquet`` is treated as a single file.
    """
    num_partitions = spark.sparkContext.defaultParallelism
    folders = create_single_row_df(spark).select(F.lit(root.rstrip("/")).alias("path"))
    levels = []
    while not folders.isEmpty():
        entries = folders.repartition(num_partitions, "path").mapInArrow(
            _list_folder_entries, _to_spark_schema(_ENTRY_SCHEMA)
        )
        levels.append(checkpoint_dataframe(entries))
        folders = levels[-1].where("is_folder")
    files = union_all(levels).where("NOT is_folder")
    return files.repartition(num_partitions, "path").mapInArrow(
        _describe_files, _to_spark_schema(_LISTING_SCHEMA)
    )


def with_folder(listing: DataFrame, folder: str) -> DataFrame:
    """Add a placeholder row for ``folder`` so that it appears in the listing even without files."""
    placeholder = create_single_row_df(listing.sparkSession).select(
        F.lit(f"{folder}/").alias("file_path")
    )
    return union_all([listing, placeholder])


def fetch_files(plan: DataFrame, base_url: str) -> DataFrame:
    """Eagerly download each non-skipped file in a fetch plan from ``<base_url>/<file_name>``.

    Returns each file with its ``error``, null on success; one failure does not stop the others. A
    file is moved to its final path only once complete, so failed or duplicate task attempts are safe.
    """

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            files = batch.to_pylist()
            for file in files:
                try:
                    _download(
                        f"{base_url}/{file['file_name']}",
                        file["folder"] + file["file_name"],
                    )
                except (OSError, HTTPException) as error:
                    file["error"] = str(error)
            yield pa.RecordBatch.from_pylist(files, _FETCH_RESULT_SCHEMA)

    pending = plan.where("action <> 'skip'").repartition(
        MAX_DOWNLOADS, "folder", "file_name"
    )
    return checkpoint_dataframe(
        pending.mapInArrow(fetch_partition, _to_spark_schema(_FETCH_RESULT_SCHEMA))
    )


def raise_on_fetch_errors(results: DataFrame) -> None:
    """Raise ``FileNotFoundError`` if any download in the :func:`fetch_files` results failed."""
    failed = results.where("error IS NOT NULL")
    if example := failed.first():
        raise FileNotFoundError(
            f"{failed.count()} downloads failed, such as {example.file_name}: {example.error}"
        )


def _to_spark_schema(schema: pa.Schema) -> StructType:
    return from_arrow_schema(schema, prefer_timestamp_ntz=True)


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    if "://" not in path:
        return fs.LocalFileSystem(), path.removeprefix("file:")
    return fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))


def _list_folder_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for folder in batch["path"].to_pylist():
            file_system, location = _resolve_filesystem(folder)
            file_infos = file_system.get_file_info(
                fs.FileSelector(location, allow_not_found=True)
            )
            entries = [
                {"path": f"{folder}/{entry.base_name}", "is_folder": _is_folder(entry)}
                for entry in file_infos
            ]
            yield pa.RecordBatch.from_pylist(entries, _ENTRY_SCHEMA)


def _is_folder(entry: fs.FileInfo) -> bool:
    return entry.type == fs.FileType.Directory and entry.extension != "parquet"


def _describe_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        files = [_describe_file(path) for path in batch["path"].to_pylist()]
        yield pa.RecordBatch.from_pylist(
            [file for file in files if file], _LISTING_SCHEMA
        )


def _describe_file(path: str) -> dict[str, object] | None:
    """Return the listing row for a file, or None if it was deleted after its folder was listed."""
    file_system, location = _resolve_filesystem(path)
    entry = file_system.get_file_info(location)
    if entry.type == fs.FileType.NotFound:
        return None
    parts = [entry]
    if entry.type == fs.FileType.Directory:
        file_infos = file_system.get_file_info(
            fs.FileSelector(location, recursive=True)
        )
        parts = [
            part
            for part in file_infos
            if part.is_file and part.base_name[0] not in "._"
        ]
    return {
        "file_path": path,
        "size_bytes": sum(part.size for part in parts),
        "modified_at": entry.mtime,
        "file_schema": _read_columns(file_system, parts[0].path) if parts else None,
    }


def _read_columns(
    file_system: fs.FileSystem, location: str
) -> list[tuple[str, str]] | None:
    try:
        schema = pq.read_schema(location, filesystem=file_system)
    except (pa.ArrowInvalid, OSError):
        return None
    return [(field.name, _type_name(field.type)) for field in schema]


def _type_name(arrow_type: pa.DataType) -> str:
    """Return the Spark type name, falling back to the Arrow name for unsupported types."""
    try:
        return from_arrow_type(arrow_type, prefer_timestamp_ntz=True).simpleString()
    except PySparkTypeError:
        return str(arrow_type)


def _download(url: str, path: str) -> None:
    file_system, location = _resolve_filesystem(path)
    folder = location.rpartition("/")[0]
    temp_path = f"{folder}/.draft-{uuid.uuid4().hex}"
    file_system.create_dir(folder)
    with urlopen(url, timeout=DOWNLOAD_TIMEOUT_SECONDS) as response:
        output_stream = file_system.open_output_stream(temp_path)
        try:
            with output_stream:
                shutil.copyfileobj(response, output_stream)
                bytes_received = output_stream.tell()
            if bytes_received != int(
                response.headers.get("Content-Length", bytes_received)
            ):
                raise OSError(f"{url} ended after {bytes_received} bytes")
        except BaseException:
            file_system.delete_file(temp_path)
            raise
    file_system.move(temp_path, location)
