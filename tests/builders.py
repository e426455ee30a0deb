"""Builders for small test landing directories. All trips, zones and file names are synthetic."""

from __future__ import annotations

import math
import random
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

NAN, INF = math.nan, math.inf
TIMESTAMP_TYPE = pa.timestamp("us")

JANUARY_TYPES = {
    "VendorID": pa.int64(),
    "tpep_pickup_datetime": TIMESTAMP_TYPE,
    "tpep_dropoff_datetime": TIMESTAMP_TYPE,
    "passenger_count": pa.float64(),
    "trip_distance": pa.float64(),
    "RatecodeID": pa.float64(),
    "store_and_fwd_flag": pa.string(),
    "PULocationID": pa.int64(),
    "DOLocationID": pa.int64(),
    "payment_type": pa.int64(),
    "fare_amount": pa.float64(),
    "extra": pa.float64(),
    "mta_tax": pa.float64(),
    "tip_amount": pa.float64(),
    "tolls_amount": pa.float64(),
    "improvement_surcharge": pa.float64(),
    "total_amount": pa.float64(),
    "congestion_surcharge": pa.float64(),
    "airport_fee": pa.float64(),
}


def _apply_schema_drift(
    renames: Mapping[str, str | None], **types: pa.DataType
) -> dict[str, pa.DataType]:
    columns = {
        renames.get(name, name): dtype
        for name, dtype in {**JANUARY_TYPES, **types}.items()
    }
    return {name: dtype for name, dtype in columns.items() if name}


JANUARY_TABLE = "yellow_tripdata_2023_01"
FEBRUARY_TABLE = "yellow_tripdata_2023_02"
MARCH_TABLE = "yellow_tripdata_2023_03"
REISSUE_TABLE = "yellow_reissue_2023_02"
GREEN_TABLE = "green_tripdata_2023_01"

# Column names and types differ between files to mimic real schema drift.
TRIP_TABLES = {
    JANUARY_TABLE: JANUARY_TYPES,
    FEBRUARY_TABLE: _apply_schema_drift(
        {"airport_fee": "Airport_fee"},
        VendorID=pa.int32(),
        passenger_count=pa.int64(),
        PULocationID=pa.int32(),
    ),
    MARCH_TABLE: _apply_schema_drift(
        {"airport_fee": "Airport_fee"},
        passenger_count=pa.int64(),
        improvement_surcharge=pa.float32(),
        cbd_fee=pa.int32(),
    ),
    REISSUE_TABLE: _apply_schema_drift(
        {"RatecodeID": "RateCodeID"}, RatecodeID=pa.int32()
    ),
    GREEN_TABLE: _apply_schema_drift(
        {
            "tpep_pickup_datetime": "lpep_pickup_datetime",
            "tpep_dropoff_datetime": "lpep_dropoff_datetime",
            "airport_fee": None,
        },
        ehail_fee=pa.decimal128(6, 2),
        trip_type=pa.int16(),
    ),
}

LISTING_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "size_bytes": pa.int64(),
        "modified_at": TIMESTAMP_TYPE,
        "file_schema": pa.list_(pa.struct({"name": pa.string(), "dtype": pa.string()})),
    }
)
ZONES_SCHEMA = pa.schema(
    {
        "location_id": pa.int64(),
        "borough": pa.string(),
        "zone_name": pa.string(),
        "service_zone": pa.string(),
    }
)


def make_trip(
    pickup: str | datetime = "2023-01-10 08:00", minutes: float = 10, **overrides
) -> dict:
    """Build a valid card-paid trip with a consistent total, applying any landing column overrides."""
    pickup_time = datetime.fromisoformat(pickup) if isinstance(pickup, str) else pickup
    return {
        "VendorID": 1,
        "tpep_pickup_datetime": pickup_time,
        "tpep_dropoff_datetime": pickup_time + timedelta(minutes=minutes),
        "passenger_count": 1,
        "trip_distance": 2.0,
        "RatecodeID": 1,
        "store_and_fwd_flag": "N",
        "PULocationID": 1,
        "DOLocationID": 2,
        "payment_type": 1,
        "fare_amount": 10.0,
        "tip_amount": 2.0,
        "total_amount": 12.0,
        **overrides,
    }


def write_trips(
    path: Path, trips: Iterable[dict], types: Mapping[str, pa.DataType]
) -> Path:
    """Write trips as a Parquet file with the given column names and types."""
    rows = [{name.lower(): value for name, value in trip.items()} for trip in trips]
    columns = {
        name: pa.array(
            [row.get(name.lower().replace("lpep_", "tpep_")) for row in rows],
            dtype,
            from_pandas=pa.types.is_integer(dtype),
        )
        for name, dtype in types.items()
    }
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(columns), path)
    return path


def write_landing_file(
    landing_dir: Path | str, table: str, trips: Iterable[dict]
) -> Path:
    """Write one of ``TRIP_TABLES`` to a landing directory."""
    return write_trips(Path(landing_dir, f"{table}.parquet"), trips, TRIP_TABLES[table])


def write_rows(path: Path, rows: Iterable[tuple], schema: pa.Schema) -> None:
    """Write tuples as a Parquet file."""
    records = [dict(zip(schema.names, row)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_empty_tables(data_dir: Path) -> None:
    """Write every input table with its schema and no rows."""
    for table in TRIP_TABLES:
        write_landing_file(data_dir, table, [])
    write_rows(data_dir / "landing_files.parquet", [], LISTING_SCHEMA)
    write_rows(data_dir / "taxi_zones.parquet", [], ZONES_SCHEMA)


def write_edge_case_tables(data_dir: Path, seed: int = 7) -> None:
    """Write all input tables with ties, nulls, non-finite numbers, duplicates and unusual timestamps."""
    rng = random.Random(seed)
    shared_trips = [_make_dirty_trip(rng) for _ in range(30)]
    for table in TRIP_TABLES:
        trips = [_make_dirty_trip(rng) for _ in range(250)]
        reversals = [
            {**trip, "total_amount": -trip["total_amount"]}
            for trip in rng.choices(trips + shared_trips, k=40)
            if trip["total_amount"]
        ]
        null_rows = [{}]
        edge_cases = (
            _make_edge_case_trips() if table in (JANUARY_TABLE, MARCH_TABLE) else []
        )
        write_landing_file(
            data_dir,
            table,
            trips
            + rng.choices(shared_trips, k=40)
            + reversals
            + null_rows
            + edge_cases,
        )
    write_rows(
        data_dir / "landing_files.parquet", _make_edge_case_listing(rng), LISTING_SCHEMA
    )
    zones = [
        (1, "North", "Docks", "Core"),
        (2, "north ", "Docks", "Outer"),
        (3, None, None, None),
        (4, "unknown", "Cañada 'Alta'", "Airport"),
        (5, "South", "Unvisited", "Outer"),
    ]
    write_rows(data_dir / "taxi_zones.parquet", zones, ZONES_SCHEMA)


def _make_dirty_trip(rng: random.Random) -> dict:
    pickup_times = [
        "1969-12-31 23:59:58.5",
        "2001-01-01 00:00",
        "2022-12-31 23:55",
        "2023-01-01 00:00",
        "2023-01-28 23:59:59.999999",
        "2023-02-25 23:50",
        "2023-02-26 00:05",
        "2023-03-12 01:55",
        "2023-03-12 02:30",
        "2023-03-31 23:55",
        "2023-11-05 01:30",
        "2031-01-01 12:00",
    ]
    offset = timedelta(seconds=rng.choice([0, 0, 0.000001, 0.75, 300, 1234]))
    row = make_trip(
        datetime.fromisoformat(rng.choice(pickup_times)) + offset,
        rng.choice([-5, 0, 0.005, 1, 5, 5, 7.51, 12, 30, 180, 720, 721, 60 * 24 * 400]),
        VendorID=rng.choice([1, 1, 1, 2]),
        passenger_count=rng.choice([0, 1, 1, 1, 2, 2, 4, NAN, -1]),
        trip_distance=rng.choice(
            [0.0, -0.0, 0.01, 1.5, 2.25, 8.335, 100.0, 9000.0, -2.0]
        ),
        RatecodeID=rng.choice([1, 1, 1, 2, 99]),
        store_and_fwd_flag=rng.choice(["N", "N", "Y", "y", "", " N", "Ｎ"]),
        PULocationID=rng.choice([1, 1, 2, 3, 4, 999]),
        DOLocationID=rng.choice([1, 2, 2, 3, 4, 0]),
        payment_type=rng.choice([0, 1, 1, 2, 3, 4]),
        fare_amount=rng.choice(
            [0.0, 1.005, 2.675, 10.0, 10.01, 100.0, 500.0, 3000.5, -10.0]
        ),
        tip_amount=rng.choice([0.0, 0.01, 0.125, 2.0, -0.01, -1.005]),
        improvement_surcharge=rng.choice([0.0, 0.0, 0.3]),
        total_amount=rng.choice(
            [0.0, -0.0, 0.1, 1.005, 12.0, 12.0, 12.01, 102.3, -12.0]
        ),
        airport_fee=rng.choice([None, 0.0, 1.25]),
        cbd_fee=rng.choice([None, 0, 1]),
    )
    return {name: None if rng.random() < 0.02 else value for name, value in row.items()}


def _make_edge_case_trips() -> list[dict]:
    """Build trips on dedicated days, so a single edge case determines each day's result."""
    return [
        make_trip("2023-01-03 10:00", tip_amount=None),
        make_trip("2023-01-04 10:00", fare_amount=0.0, total_amount=0.0),
        make_trip("2023-01-11 10:00", fare_amount=1.0, tip_amount=-0.01),
        make_trip("2023-01-11 11:00", fare_amount=1.01, tip_amount=0.0),
        make_trip("2023-01-12 10:00", minutes=0.001),
        make_trip("2023-12-28 10:00", tip_amount=NAN),
        make_trip(
            "2023-12-29 10:00", tip_amount=INF, trip_distance=INF, total_amount=INF
        ),
        make_trip(
            "2023-12-30 10:00", fare_amount=NAN, trip_distance=NAN, total_amount=NAN
        ),
        make_trip("2023-12-30 11:00", PULocationID=2),
        make_trip("2023-12-31 23:59:59.999999"),
        make_trip("2024-01-01 00:00"),
    ]


def _make_edge_case_listing(rng: random.Random) -> list[tuple]:
    directories = [
        "",
        "a/",
        "A/",
        "a/b c/",
        "cañada/",
        "x_2021-07.parquet/",
        "line\nbreak/",
        "/",
    ]
    file_names = [
        *(f"yellow_tripdata_2022-{month:02d}.parquet" for month in (9, 10, 11, 12)),
        *(
            f"yellow_tripdata_2023-{month}.parquet"
            for month in ("01", "02", "03", "04")
        ),
        *(f"yellow_tripdata_2023-{month}.parquet" for month in ("13", "1", "")),
        *(
            f"green_tripdata_{period}.parquet"
            for period in ("1999-12", "2022-11", "2023-02")
        ),
        "fhv_tripdata_2024-01.parquet",
        "yellow_tripdata_2023-01 (1).parquet",
        "yellow_tripdata_2023-02.parquet\n",
        "yellow_tripdata_2023-02.parquet.tmp",
        "yellow_tripdata_2023–03.parquet",
        "yellow_tripdata_2023-０３.parquet",
        "Yellow_Tripdata_2023-03.parquet",
        "_SUCCESS",
        "",
    ]
    base_cols = [
        (name, "timestamp_ntz" if dtype == TIMESTAMP_TYPE else "double")
        for name, dtype in JANUARY_TYPES.items()
    ]
    edge_case_cols = [
        ("VENDORID", "int"),
        ("VendorID", "smallint"),
        ("TPEP_PICKUP_DATETIME", "string"),
        ("tpep_dropoff_datetime", "date"),
        ("fare_amount ", "float"),
        ("año", "bigint"),
        ("AÑO", "string"),
        ("a.b", "decimal(6,2)"),
        (None, "int"),
        ("tip_amount", None),
    ]

    def make_random_schema() -> list[tuple] | None:
        columns = [column for column in base_cols if rng.random() > 0.03]
        for column in rng.sample(edge_case_cols, rng.choice([0, 0, 1, 3])):
            columns.insert(rng.randrange(len(columns)), column)
        mistyped_cols = [(name, "string") for name, _ in base_cols]
        return rng.choice(
            [
                columns,
                columns,
                columns,
                base_cols,
                base_cols[::-1],
                mistyped_cols,
                [],
                None,
            ]
        )

    return [
        (
            directory + name,
            rng.choice([0, 1000, 1001, 5000, 5000]),
            datetime(2023, 4, 1),
            make_random_schema(),
        )
        for directory in directories
        for name in file_names
        if rng.random() < 0.7
    ]
