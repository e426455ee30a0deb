"""Monthly job: load landing files into bronze and silver, then publish and test the daily mart.

Scheduling is handled externally. Runs are idempotent and resumable: every stage overwrites its
output, and completed stages are recorded in the lake.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Mapping, Sequence
from time import sleep

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.landing import transfers
from meterlake.landing.completeness import plan_fetches
from meterlake.layers.bronze import load_bronze
from meterlake.layers.gold import publish_daily_revenue
from meterlake.layers.silver import build_silver
from meterlake.quality.table_tests import check_published_mart
from meterlake.sources import storage
from meterlake.sources.deliveries import (
    DEFAULT_MONTHS,
    DEFAULT_SERVICE,
    DEFAULT_YEAR,
    EMPTY_FILE_MAX_BYTES,
    find_landing_files,
    build_monthly_file_name,
    require_landing_files,
)
from meterlake.sources.lake import Lake
from meterlake.sources.schemas import union_all

log = logging.getLogger(__name__)

RETRIES = 1
RETRY_DELAY_SECONDS = 120.0

Stages = Mapping[str, Callable[[], object]]


class StageFailed(RuntimeError):
    """Raised when a stage exhausts its retries. Downstream stages are not started."""


def download_missing_files(
    spark: SparkSession,
    landing_dir: str,
    source_url: str,
    service: str,
    year: int,
    months: Sequence[int],
) -> None:
    """Download the expected files that are missing or empty in ``landing_dir``."""
    listing = transfers.with_folder(
        transfers.build_file_listing(spark, landing_dir), landing_dir
    )
    fetch_plan = plan_fetches(listing, service, year, months).filter(
        F.col("folder") == f"{landing_dir}/"
    )
    transfers.raise_on_fetch_errors(transfers.fetch_files(fetch_plan, source_url))


def check_landing(
    spark: SparkSession,
    landing_dir: str,
    service: str,
    year: int,
    months: Sequence[int],
) -> None:
    """Raise unless each expected month has a file that is large enough to contain trips."""
    available_months = {
        landing_file.month
        for landing_file in find_landing_files(spark, landing_dir, service, year)
        if storage.size_bytes(spark, landing_file.path) > EMPTY_FILE_MAX_BYTES
    }
    missing_files = [
        build_monthly_file_name(service, year, month)
        for month in months
        if f"{month:02d}" not in available_months
    ]
    if missing_files:
        raise FileNotFoundError(
            f"Missing or empty in {landing_dir}: {', '.join(missing_files)}"
        )


def monthly_stages(
    lake: Lake,
    landing_dir: str,
    service: str = DEFAULT_SERVICE,
    year: int = DEFAULT_YEAR,
    months: Sequence[int] = DEFAULT_MONTHS,
    source_url: str | None = None,
    table_name: str | None = None,
) -> Stages:
    """Return the monthly job's stages, keyed by name in execution order.

    If ``source_url`` is set, the first stage downloads missing files; otherwise it only checks them.
    If ``table_name`` is set, the mart is also registered in the catalog.
    """
    spark = lake.spark

    def run_landing_stage() -> None:
        if source_url:
            download_missing_files(
                spark, landing_dir.rstrip("/"), source_url, service, year, months
            )
        check_landing(spark, landing_dir, service, year, months)

    return {
        "landing": run_landing_stage,
        "bronze": lambda: load_bronze(
            lake, require_landing_files(spark, landing_dir, service, year)
        ),
        "silver": lambda: build_silver(lake),
        "gold": lambda: publish_daily_revenue(lake, year, table_name),
        "tests": lambda: check_published_mart(lake),
    }


def run_stages(
    lake: Lake,
    stages: Stages,
    run_id: str | None = None,
    retry_delay_seconds: float = RETRY_DELAY_SECONDS,
) -> dict[str, int]:
    """Run ``stages`` in order, retrying each once on failure; return the attempt count per stage.

    Reusing a ``run_id``, even from another application, resumes that run and skips its completed
    stages. Omitting it starts a new run.
    """
    run_id = run_id or uuid.uuid4().hex
    log.info("Run %s", run_id)
    attempts = {}
    for name, stage in stages.items():
        record_path = f"{lake.run_folder(run_id)}/{name}.json"
        if storage.exists(lake.spark, record_path):
            log.info("Stage %s has already finished", name)
            attempts[name] = storage.read_json_record(lake.spark, record_path)[
                "attempts"
            ]
        else:
            attempts[name] = _run_with_retries(name, stage, retry_delay_seconds)
            storage.write_record(lake.spark, record_path, {"attempts": attempts[name]})
    return attempts


def summarize_run(
    lake: Lake, landing: DataFrame, attempts: Mapping[str, int]
) -> DataFrame:
    """Return each completed stage's position, attempt count, and current row and trip counts."""
    mart_output = (lake.published_mart.read(), "coalesce(sum(total_trips), 0)")
    stage_outputs = {
        "landing": (landing, "count(*)"),
        "bronze": (lake.bronze.read(), "count(*)"),
        "silver": (lake.silver.read(), "count(*)"),
        "gold": mart_output,
        "tests": mart_output,
    }
    return union_all(
        df.selectExpr(
            f"'{stage}' AS stage",
            f"{position} AS position",
            f"{attempts[stage]} AS attempts",
            "count(*) AS row_count",
            f"{trip_count_sql} AS trips",
        )
        for position, (stage, (df, trip_count_sql)) in enumerate(
            stage_outputs.items(), start=1
        )
    )


def monthly_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full monthly job on ``data_dir`` in a scratch lake and return the tested mart."""
    lake = Lake.scratch(spark)
    run_stages(lake, monthly_stages(lake, data_dir))
    return lake.published_mart.read().orderBy("pickup_date")


def _run_with_retries(
    name: str, stage: Callable[[], object], retry_delay_seconds: float
) -> int:
    attempt = 1
    while True:
        log.info("Stage %s, attempt %d", name, attempt)
        try:
            stage()
            return attempt
        except Exception as error:
            if attempt > RETRIES:
                raise StageFailed(
                    f"Stage {name} failed {attempt} times: {error}"
                ) from error
            log.warning(
                "Stage %s failed; retrying in %g s: %s",
                name,
                retry_delay_seconds,
                error,
            )
        sleep(retry_delay_seconds)
        attempt += 1
