"""Tests for sampling, listing and fetching landing files."""

import logging
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from meterlake.landing import completeness, inspection, transfers
from meterlake.sources.deliveries import find_landing_files, read_landing_files
from tests.builders import (
    FEBRUARY_TABLE,
    JANUARY_TABLE,
    JANUARY_TYPES,
    write_landing_file,
    make_trip,
    write_trips,
)
from tests.comparing import select


def test_sample_returns_five_deterministic_rows_per_file(spark, data_dir):
    sample = sorted(
        inspection.landing_sample(spark, data_dir).collect(), key=lambda row: row[:2]
    )
    source_rows = select(
        data_dir, "SELECT month, * EXCLUDE (service_type, year, month) FROM bronze"
    )
    months = sorted({row[0] for row in source_rows})
    assert [row[:2] for row in sample] == [
        (month, n) for month in months for n in range(1, 6)
    ]
    assert Counter(repr((row.month, *row[2:])) for row in sample) <= Counter(
        map(repr, source_rows)
    )
    second_sample = inspection.landing_sample(spark, data_dir).collect()
    assert sorted(map(repr, second_sample)) == sorted(map(repr, sample))


def test_sample_widens_trip_column_types_but_not_draw_index(spark, sample_dir):
    dtypes = inspection.landing_sample(spark, sample_dir).dtypes
    assert dtypes[:3] == [("month", "string"), ("draw", "int"), ("VendorID", "double")]


def test_sample_is_uniform_and_includes_all_rows_of_small_files(spark, landing):
    write_landing_file(
        landing,
        JANUARY_TABLE,
        [make_trip(extra=-1.0)] * 1000
        + [make_trip(extra=float(n)) for n in range(2000)],
    )
    write_landing_file(landing, FEBRUARY_TABLE, [make_trip(), make_trip()])
    files = read_landing_files(spark, find_landing_files(spark, landing))
    sample = inspection.draw_sample(files, size=600).collect()
    bucket_counts = Counter(row.extra // 1000 for row in sample if row.month == "01")
    assert all(160 < bucket_counts[bucket] < 240 for bucket in (-1, 0, 1))
    assert sorted(row.draw for row in sample if row.month == "02") == [1, 2]


def test_identical_schemas_report_no_drift(spark, landing, caplog):
    for table in (JANUARY_TABLE, FEBRUARY_TABLE):
        write_trips(Path(landing, f"{table}.parquet"), [], JANUARY_TYPES)
    with caplog.at_level(logging.INFO, "meterlake"):
        assert inspection.dtype_matrix(spark, landing).filter("differs").isEmpty()
    assert "same columns with the same types" in caplog.text


def test_listing_includes_valid_empty_truncated_and_multipart_files(spark, landing):
    name = "yellow_tripdata_2023-01.parquet"
    valid_path = write_trips(
        Path(landing, "north", "año 1", name), [make_trip()], JANUARY_TYPES
    )
    for part in ("part-0.parquet", "part-1.parquet"):
        write_trips(Path(landing, "split", name, part), [make_trip()], JANUARY_TYPES)
    Path(landing, name).touch()
    # Simulate an interrupted transfer.
    Path(landing, "north", name).write_bytes(valid_path.read_bytes()[:2000])

    listing_df = transfers.build_file_listing(spark, landing)
    sizes = {
        row.file_path[len(landing) : -len(name)]: row.size_bytes
        for row in listing_df.collect()
    }
    size = valid_path.stat().st_size
    assert sizes == {
        "/": 0,
        "/north/": 2000,
        "/north/año 1/": size,
        "/split/": 2 * size,
    }
    verdicts = [
        row.verdict for row in sorted(completeness.admit_files(listing_df).collect())
    ]
    assert verdicts == ["ok", "unreadable", "ok", "too_small"]
    file_schema = (
        listing_df.filter(listing_df.file_path == str(valid_path)).first().file_schema
    )
    assert file_schema == spark.read.parquet(str(valid_path)).dtypes


def test_listing_handles_non_spark_types_and_deleted_files(spark, landing):
    pq.write_table(
        pa.table({"seats": pa.array([4], pa.uint64())}), Path(landing, "cabs.parquet")
    )
    Path(landing, "upload.tmp").touch()
    listing_df = transfers.build_file_listing(spark, landing)
    Path(landing, "upload.tmp").unlink()
    assert [row.file_schema for row in listing_df.collect()] == [[("seats", "uint64")]]


def test_fetch_follows_plan_and_reports_failures(spark, landing, tmp_path):
    file_names = [f"green_tripdata_2024-{month:02d}.parquet" for month in (5, 6, 7, 8)]
    source_dir = tmp_path / "published"
    source_dir.mkdir()
    for name in file_names[:3]:
        (source_dir / name).write_bytes(b"new" * 1000)
    Path(landing, file_names[0]).write_bytes(b"old" * 1000)
    Path(landing, file_names[1]).write_bytes(b"old")

    listing_df = transfers.build_file_listing(spark, landing)
    plan_df = completeness.plan_fetches(listing_df, "green", 2024, [5, 6, 7, 8])
    assert [row.action for row in sorted(plan_df.collect())] == [
        "skip",
        "refetch",
        "fetch",
        "fetch",
    ]
    results = sorted(transfers.fetch_files(plan_df, source_dir.as_uri()).collect())
    assert [row.error is None for row in results] == [True, True, False]
    contents = [path.read_bytes()[-3:] for path in sorted(Path(landing).iterdir())]
    assert contents == [b"old", b"new", b"new"]
