"""Tests for running every job and report from the command line."""

import logging
from pathlib import Path

import pytest

from meterlake import cli
from meterlake.reports import REPORTS
from tests.builders import (
    FEBRUARY_TABLE,
    JANUARY_TABLE,
    JANUARY_TYPES,
    REISSUE_TABLE,
    make_trip,
    write_trips,
)


@pytest.fixture(autouse=True)
def default_log_level():
    yield
    cli.log.setLevel(logging.NOTSET)


@pytest.fixture(scope="module")
def run(spark, sample_dir, tmp_path_factory):
    """Run a CLI command against a lake populated by the monthly refresh job."""
    path_args = [
        "--landing",
        sample_dir,
        "--lake",
        str(tmp_path_factory.mktemp("lake")),
    ]

    def run_job(*args):
        return cli.main([*args, *path_args], spark)

    assert run_job("refresh", "--retry-delay", "0") == 0
    return run_job


@pytest.mark.parametrize(
    "command",
    [
        "fetch-plan --service green --months 1 2",
        "bronze",
        "bronze --append",
        "bronze-month 2",
        "silver",
        "gold",
        "publish",
        "test-mart",
        "refresh --incremental --retry-delay 0",
        "marts",
        "service-mart",
        "quarantine",
        "deduplicate",
        "by-pickup-month",
        "compact",
        *(f"stream {name}" for name in cli.STREAMS),
    ],
)
def test_job_succeeds(run, command):
    assert run(*command.split()) == 0


@pytest.mark.parametrize("name", REPORTS)
def test_report_writes_rows(spark, run, sample_dir, tmp_path, name):
    if name == "approx_distinct_routes":
        assert run("marts") == 0
    output_path = str(tmp_path / "result")
    listing_path = f"{sample_dir}/landing_files.parquet"
    assert run("report", name, "--listing", listing_path, "--output", output_path) == 0
    assert not spark.read.parquet(output_path).isEmpty()


def test_reissue_workflow_reports_restated_days(run, sample_dir, capsys):
    original, reissue = (
        f"{sample_dir}/{table}.parquet" for table in (FEBRUARY_TABLE, REISSUE_TABLE)
    )
    assert run("diff", original, reissue) == 0
    assert run("diff", original, reissue, "--by-trip") == 0
    assert run("replace-month", reissue) == 0
    assert run("upsert", original, reissue) == 0
    assert run("compare-versions", "1", "--show", "100") == 0
    assert "restated" in capsys.readouterr().out


def test_sql_command_reads_stored_layers(run, capsys):
    assert run("sql", "SELECT max(service_type) FROM bronze_trips") == 0
    assert "yellow" in capsys.readouterr().out
    assert run("sql", "SELECT no_such_column FROM bronze_trips") == 1


def test_fetch_refresh_and_export_end_to_end(spark, tmp_path):
    source_dir = tmp_path / "published"
    write_trips(
        source_dir / "yellow_tripdata_2024-07.parquet",
        [make_trip("2024-07-01")],
        JANUARY_TYPES,
    )
    database = cli.Database.in_memory(spark)
    common_args = [
        "--landing",
        f"{tmp_path}/new",
        "--lake",
        f"{tmp_path}/lake",
        "--year",
        "2024",
    ]
    for command in (
        ["fetch", "--from-url", source_dir.as_uri()],
        ["refresh", "--retry-delay", "0"],
        ["export", "--url", database.url],
    ):
        assert cli.main([*command, *common_args, "--months", "7"], spark) == 0
    assert (
        database.read_table(spark, "gold_daily_revenue").first().total_revenue == 12.0
    )
    assert (
        cli.main(["fetch", "--from-url", source_dir.as_uri(), *common_args], spark) == 1
    )


def test_failures_are_logged_and_return_exit_code_one(spark, tmp_path, caplog):
    assert cli.main(["report", "dashboard_kpis", "--lake", str(tmp_path)], spark) == 1
    assert "No finished table" in caplog.text
    assert cli.main(["silver"], spark) == 1
    assert "needs --lake" in caplog.text
    assert not list(Path(tmp_path).iterdir())


def test_migrated_lake_supports_star_recall_and_publish_jobs(
    run, spark, sample_dir, tmp_path
):
    assert run("migrate", str(tmp_path / "orc"), "orc") == 0
    orc_args = [
        "--landing",
        sample_dir,
        "--lake",
        str(tmp_path / "orc"),
        "--format",
        "orc",
    ]
    for job in (
        ["star"],
        ["recall", f"{sample_dir}/{JANUARY_TABLE}.parquet"],
        ["publish-silver", "outside_trips", str(tmp_path / "outside")],
    ):
        assert cli.main([*job, *orc_args], spark) == 0
    assert {row.month for row in spark.table("outside_trips").collect()} == {"02", "03"}
