"""Run a lakehouse job. The exit status is 0 only if the whole job succeeds."""

from __future__ import annotations

import argparse
import logging
import os
from argparse import Namespace
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from meterlake.estimates import routes
from meterlake.landing import completeness, transfers
from meterlake.layers import bronze, gold, silver
from meterlake.maintenance import (
    duplicates,
    formats,
    incremental,
    layout,
    recalls,
    reissues,
)
from meterlake.marts import breakdowns, star
from meterlake.operators.expectations import ExpectationsFailed
from meterlake.plans import increments, refresh
from meterlake.quality import lineage, table_tests, validity
from meterlake.reports import REPORTS, Inputs, MissingOption
from meterlake.serving import export, publishing, views
from meterlake.session import build_session
from meterlake.sources import deliveries
from meterlake.sources.deliveries import LandingFile
from meterlake.sources.jdbc import Database
from meterlake.sources.lake import Lake, LakeMismatchError
from meterlake.sources.schemas import SchemaError
from meterlake.sources.tables import DEFAULT_FORMAT
from meterlake.streaming import arrivals, figures, rows, sinks

log = logging.getLogger("meterlake")

PASSWORD_ENV_VAR = "METERLAKE_EXPORT_PASSWORD"

# Errors with self-explanatory messages. All other exceptions propagate with a traceback.
HANDLED_EXCEPTIONS = (
    AnalysisException,
    ExpectationsFailed,
    FileExistsError,
    FileNotFoundError,
    MissingOption,
    SchemaError,
    LakeMismatchError,
    arrivals.UnexpectedLandingFileError,
    formats.ConversionMismatchError,
    refresh.StageFailed,
)

# Writer for each stream, called with the lake, the streaming DataFrame and the reporting year.
STREAMS: dict[str, Callable[[Lake, DataFrame, int], DataFrame]] = {
    "bronze": lambda lake, landing_df, _: rows.feed_bronze(lake, landing_df),
    "silver": lambda lake, trips, _: rows.feed_silver(lake, trips),
    "distinct-trips": rows.feed_distinct_trips,
    "daily-revenue": figures.feed_daily_revenue,
    "hourly-quality": lambda lake, trips, _: figures.feed_hourly_quality(lake, trips),
    "zone-demand": figures.feed_zone_demand,
    "closed-books": lambda lake, trips, _: figures.feed_closed_books(lake, trips),
}

Job = Callable[[Inputs, Namespace], DataFrame | None]

_JOBS: dict[str, tuple[Job, dict[str, dict[str, Any]]]] = {}


def _register_job(
    name: str, arguments: dict[str, dict[str, Any]] | None = None
) -> Callable[[Job], Job]:
    """Register a function as the subcommand ``name``, using its docstring as the help text."""

    def register(job_func: Job) -> Job:
        _JOBS[name] = job_func, arguments or {}
        return job_func

    return register


@_register_job("fetch-plan")
def _fetch_plan(inputs: Inputs, args: Namespace) -> DataFrame:
    """Plan which monthly files to skip, fetch or refetch for each landing folder."""
    listing = inputs.listing
    if listing.isEmpty():
        listing = transfers.with_folder(listing, inputs.landing)
    return completeness.plan_fetches(
        listing, inputs.service, inputs.year, inputs.months
    )


@_register_job(
    "fetch",
    {"--from-url": {"required": True, "help": "where the monthly files are published"}},
)
def _fetch(inputs: Inputs, args: Namespace) -> DataFrame:
    """Download the monthly files that are missing or empty."""
    results_df = transfers.fetch_files(_fetch_plan(inputs, args), args.from_url)
    transfers.raise_on_fetch_errors(results_df)
    return results_df


@_register_job(
    "bronze",
    {"--append": {"action": "store_true", "help": "load only new and changed files"}},
)
def _bronze(inputs: Inputs, args: Namespace) -> None:
    """Load the monthly landing files into bronze, overwriting it by default."""
    load = bronze.append_bronze if args.append else bronze.load_bronze
    load(inputs.lake, deliveries.find_landing_files(inputs.spark, *inputs.selection))


@_register_job("bronze-month", {"month": {"type": int}})
def _bronze_month(inputs: Inputs, args: Namespace) -> DataFrame:
    """Preview the bronze rows for one file month, or write them all to --output."""
    month_df = lineage.file_month(inputs.lake.bronze.read(), inputs.year, args.month)
    return month_df if args.output else lineage.preview(month_df)


@_register_job("silver")
def _silver(inputs: Inputs, args: Namespace) -> None:
    """Rebuild silver from bronze."""
    silver.build_silver(inputs.lake)


@_register_job("gold")
def _gold(inputs: Inputs, args: Namespace) -> None:
    """Rebuild the daily mart for all pickup years from silver."""
    gold.build_daily_revenue(inputs.lake)


@_register_job(
    "publish",
    {"--table": {"default": gold.PUBLISHED_TABLE, "help": "name in the catalog"}},
)
def _publish(inputs: Inputs, args: Namespace) -> None:
    """Rebuild the published daily mart for one pickup year from silver."""
    gold.publish_daily_revenue(inputs.lake, inputs.year, args.table)


@_register_job(
    "publish-silver",
    {"table": {"help": "catalog name"}, "location": {"help": "a folder"}},
)
def _publish_silver(inputs: Inputs, args: Namespace) -> None:
    """Copy silver to a stable location and table name for external consumers."""
    publishing.publish_silver(
        inputs.silver, args.table, _resolve_path(args.location), args.format
    )


@_register_job("test-mart")
def _test_mart(inputs: Inputs, args: Namespace) -> DataFrame:
    """Run data quality tests on the published mart and fail if any test fails."""
    return table_tests.check_published_mart(inputs.lake)


@_register_job(
    "refresh",
    {
        "--from-url": {"help": "download missing monthly files from here first"},
        "--incremental": {
            "action": "store_true",
            "help": "work only on new and changed files",
        },
        "--table": {
            "default": gold.PUBLISHED_TABLE,
            "help": "the mart's name in the catalog",
        },
        "--run-id": {"help": "give the id of a stopped run to resume it"},
        "--retry-delay": {
            "type": float,
            "default": refresh.RETRY_DELAY_SECONDS,
            "help": "seconds",
        },
    },
)
def _refresh(inputs: Inputs, args: Namespace) -> DataFrame:
    """Run the monthly job: check landing, then bronze, silver, publish and test-mart."""
    build_stages = (
        increments.incremental_stages if args.incremental else refresh.monthly_stages
    )
    stages = build_stages(
        inputs.lake, *inputs.selection, inputs.months, args.from_url, args.table
    )
    attempts = refresh.run_stages(inputs.lake, stages, args.run_id, args.retry_delay)
    landing_df = bronze.to_bronze(inputs.spark, inputs.deliveries)
    return refresh.summarize_run(inputs.lake, landing_df, attempts).orderBy("position")


@_register_job(
    "export",
    {
        "--url": {"required": True, "help": "JDBC address"},
        "--user": {"help": f"the password is read from ${PASSWORD_ENV_VAR}"},
        "--table": {"default": gold.PUBLISHED_TABLE},
    },
)
def _export(inputs: Inputs, args: Namespace) -> None:
    """Replace a table in a relational database with the published mart."""
    database = Database(args.url, args.user, os.environ.get(PASSWORD_ENV_VAR))
    export.export_mart(inputs.lake, database, args.table)


@_register_job("marts")
def _marts(inputs: Inputs, args: Namespace) -> None:
    """Rebuild the zone mart, the payment mart and the daily route summaries from silver."""
    breakdowns.build_zone_mart(inputs.lake, inputs.trips, inputs.zones)
    breakdowns.build_payment_mart(inputs.lake, inputs.trips)
    routes.build_route_summaries(inputs.lake, inputs.trips)


@_register_job("star")
def _star(inputs: Inputs, args: Namespace) -> None:
    """Rebuild and test the trip fact table and its date, zone and payment dimensions."""
    star.build_star(inputs.lake, inputs.zones, inputs.year)


@_register_job(
    "service-mart", {"--services": {"nargs": "+", "default": breakdowns.SERVICES}}
)
def _service_mart(inputs: Inputs, args: Namespace) -> DataFrame:
    """Build a combined silver table and daily mart for multiple services."""
    return breakdowns.build_service_mart(
        inputs.lake, inputs.landing, args.services, inputs.year
    )


@_register_job(
    "diff",
    {
        "original": {"help": "a monthly file"},
        "reissue": {"help": "its replacement"},
        "--by-trip": {
            "action": "store_true",
            "help": "pair the old and new rows of each trip",
        },
    },
)
def _diff(inputs: Inputs, args: Namespace) -> DataFrame:
    """List the rows added or removed in a republished file."""
    diff_df = reissues.diff_rows(
        *map(inputs.spark.read.parquet, (args.original, args.reissue))
    )
    return reissues.explain_differences(diff_df) if args.by_trip else diff_df


@_register_job(
    "replace-month",
    {"reissue": {"help": "a file whose name gives the month it replaces"}},
)
def _replace_month(inputs: Inputs, args: Namespace) -> None:
    """Replace one month of silver with its republished file."""
    reissues.replace_month(inputs.lake, LandingFile.at(args.reissue))


@_register_job(
    "recall", {"files": {"nargs": "+", "help": "the part files to take back"}}
)
def _recall(inputs: Inputs, args: Namespace) -> None:
    """Delete the given part files' rows from bronze and silver, and recompute the mart."""
    recalls.recall_files(inputs.lake, list(map(_resolve_path, args.files)), inputs.year)


@_register_job(
    "migrate",
    {"new_lake": {"help": "its root folder"}, "new_format": {"help": "such as orc"}},
)
def _migrate(inputs: Inputs, args: Namespace) -> None:
    """Copy bronze, silver and the published mart to a lake with a different file format."""
    formats.migrate_lake(
        inputs.lake, Lake(inputs.spark, _resolve_path(args.new_lake), args.new_format)
    )


@_register_job(
    "upsert", {"files": {"nargs": "+", "help": "new or republished monthly files"}}
)
def _upsert(inputs: Inputs, args: Namespace) -> None:
    """Upsert monthly files into the incremental mart, creating one version per file."""
    for path in args.files:
        version = incremental.apply_deliveries(inputs.lake, [LandingFile.at(path)])
        log.info("The incremental mart is at version %d after %s", version, path)


@_register_job(
    "compare-versions", {"old": {"type": int}, "new": {"type": int, "nargs": "?"}}
)
def _compare_versions(inputs: Inputs, args: Namespace) -> DataFrame:
    """Show which days differ between two incremental mart versions (new defaults to latest)."""
    mart = inputs.lake.incremental_mart
    return reissues.compare_marts(mart.read(args.old), mart.read(args.new))


@_register_job("quarantine")
def _quarantine(inputs: Inputs, args: Namespace) -> None:
    """Rebuild the audit table of invalid trips from silver."""
    validity.build_quarantine(inputs.lake, inputs.silver)


@_register_job("deduplicate")
def _deduplicate(inputs: Inputs, args: Namespace) -> None:
    """Rebuild the deduplicated copy of silver."""
    duplicates.build_deduplicated(inputs.lake, inputs.silver)


@_register_job("by-pickup-month")
def _by_pickup_month(inputs: Inputs, args: Namespace) -> DataFrame:
    """Rebuild the copy of silver partitioned by actual pickup month."""
    partitioned = layout.build_by_pickup_month(inputs.lake, inputs.silver, inputs.year)
    return layout.measure_pickup_months(partitioned)


@_register_job(
    "compact", {"--rows-per-file": {"type": int, "default": layout.ROWS_PER_FILE}}
)
def _compact(inputs: Inputs, args: Namespace) -> DataFrame:
    """Compact fragmented monthly partitions of silver into fewer files sorted by pickup time."""
    return layout.compact(inputs.lake.silver, args.rows_per_file)


@_register_job(
    "stream",
    {
        "name": {"choices": STREAMS},
        "--every": {
            "type": float,
            "metavar": "SECONDS",
            "help": "keep looking for new files",
        },
        "--files-per-batch": {"type": int},
    },
)
def _stream(inputs: Inputs, args: Namespace) -> None:
    """Update a streaming table with the files that have landed since its last run."""
    read_stream = (
        arrivals.arriving_bronze if args.name == "bronze" else arrivals.arriving_trips
    )

    def process_new_files() -> None:
        stream_df = read_stream(inputs.spark, *inputs.selection, args.files_per_batch)
        STREAMS[args.name](inputs.lake, stream_df, inputs.year)

    if args.every is None:
        process_new_files()
    else:
        sinks.run_continuously(process_new_files, args.every)


@_register_job("sql", {"statement": {"help": "Spark SQL"}})
def _sql(inputs: Inputs, args: Namespace) -> DataFrame:
    """Query the views bronze_trips, staging_trips and gold_daily_revenue."""
    return views.run_sql(inputs.lake, args.statement)


@_register_job(
    "report",
    {"name": {"choices": REPORTS, "metavar": "NAME", "help": "one of %(choices)s"}},
)
def _report(inputs: Inputs, args: Namespace) -> DataFrame:
    """Compute a report from the silver table, or directly from landing if --lake is omitted."""
    return REPORTS[args.name](inputs)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run the job specified in ``argv`` and return the exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    spark = spark or build_session(f"meterlake {args.job}")
    locations = args.landing, args.lake, args.listing
    inputs = Inputs(
        spark, args.service, args.year, args.months, *locations, args.format
    )
    try:
        _write_or_show(args.run(inputs, args), args)
    except HANDLED_EXCEPTIONS as exc:
        log.error("%s", exc)
        return 1
    return 0


def _write_or_show(result_df: DataFrame | None, args: Namespace) -> None:
    if result_df is not None and args.output:
        result_df.write.parquet(args.output)
    elif result_df is not None:
        result_df.show(args.show, truncate=False)


def _resolve_path(path: str) -> str:
    """Make a local path absolute, since Spark tasks run in a different working directory."""
    return path.rstrip("/") if ":/" in path else os.path.abspath(path)


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--landing", type=_resolve_path, help="folder of the monthly files"
    )
    common.add_argument(
        "--lake", type=_resolve_path, help="root folder of the stored tables"
    )
    common.add_argument(
        "--format", default=DEFAULT_FORMAT, help="file format of the lake"
    )
    common.add_argument(
        "--listing", type=_resolve_path, help="a stored listing of the landing area"
    )
    common.add_argument("--service", default=deliveries.DEFAULT_SERVICE)
    common.add_argument("--year", type=int, default=deliveries.DEFAULT_YEAR)
    common.add_argument(
        "--months", type=int, nargs="+", default=deliveries.DEFAULT_MONTHS
    )
    common.add_argument(
        "--output", help="write the result as Parquet to this new folder"
    )
    common.add_argument(
        "--show", type=int, default=20, help="rows to print without --output"
    )

    parser = argparse.ArgumentParser(prog="meterlake", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, (job_func, arguments) in _JOBS.items():
        help_text = job_func.__doc__
        subparser = subparsers.add_parser(
            name, parents=[common], help=help_text, description=help_text
        )
        subparser.set_defaults(run=job_func)
        for flag, options in arguments.items():
            subparser.add_argument(flag, **options)
    return parser
