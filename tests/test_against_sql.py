"""Compare queries with their reference SQL in DuckDB on realistic, edge-case and empty tables."""

import pytest

from meterlake.crosscheck import expected_sql
from meterlake.layers import bronze, silver
from meterlake.maintenance import incremental
from meterlake.marts import star
from meterlake.quality import lineage
from meterlake.session import run_concurrently
from meterlake.streaming import rows
from tests.comparing import assert_same_table, run_duckdb_query

REFERENCE_SQL_WITHOUT_LINEAGE = {
    bronze.bronze_ingest: "layers/bronze_rows",
    silver.silver_transform: "layers/silver_rows",
    lineage.bronze_month_slice: "quality/january_slice",
    rows.stream_bronze_ingest: "layers/bronze_rows",
}


@pytest.fixture(scope="module")
def on_every_input(spark, sample_dir, awkward_dir, empty_dir):
    """Run a check on all input datasets concurrently, each in its own session and database."""
    sessions = {
        input_dir: spark.newSession()
        for input_dir in (sample_dir, awkward_dir, empty_dir)
    }
    for index, session in enumerate(sessions.values()):
        assert session.conf.get("spark.sql.session.timeZone") == "America/New_York"
        session.sql(f"CREATE DATABASE IF NOT EXISTS input_{index}")
        session.catalog.setCurrentDatabase(f"input_{index}")

    def run(check):
        def check_with_error_context(data_dir):
            try:
                check(sessions[data_dir], data_dir)
            except Exception as error:
                raise AssertionError(f"On the tables in {data_dir}: {error}") from error

        run_concurrently(spark, check_with_error_context, sessions)

    return run


@pytest.mark.parametrize("query", REFERENCE_SQL_WITHOUT_LINEAGE)
def test_query_matches_reference_sql_and_includes_lineage(on_every_input, query):
    def check(spark, data_dir):
        result_df = query(spark, data_dir)
        lineage_columns = ["source_file", "ingestion_timestamp", "batch_id"]
        expected = run_duckdb_query(
            data_dir, expected_sql(REFERENCE_SQL_WITHOUT_LINEAGE[query])
        )
        assert_same_table(result_df.drop(*lineage_columns), expected)

        loads = result_df.select("month", *lineage_columns).distinct().collect()
        assert all(
            all(load) and f"2023_{load.month}" in load.source_file for load in loads
        )
        assert len(loads) == len({load.month for load in loads})
        assert len(loads) == len({load.batch_id for load in loads})

    on_every_input(check)


def test_star_schema_contains_each_reported_trip_once(on_every_input):
    def check(spark, data_dir):
        trips_df = star.trip_star_schema(spark, data_dir)
        expected = run_duckdb_query(data_dir, expected_sql("marts/described_trips"))
        assert_same_table(trips_df.drop("trip_key"), expected)

    on_every_input(check)
