"""Tests for the star schema build's table scans and data quality checks."""

import pytest
from pyspark.sql import functions as F

from meterlake.layers.silver import read_landing_trips
from meterlake.marts import star
from meterlake.operators.expectations import (
    AcceptedValues,
    ExpectationsFailed,
    NotNull,
    Relationship,
    Unique,
    evaluate,
)
from tests.builders import JANUARY_TABLE, write_landing_file, make_trip
from tests.scans import filter_scans_by_table, recorded_scans, get_file_scans

KEY_TESTS = [Unique("id"), NotNull("id")]


@pytest.fixture
def stocked(spark, landing, lake):
    """Seed silver with duplicate trips, an unknown zone, a null payment type and a null zone."""
    edge_case_trips = [
        make_trip(DOLocationID=999, payment_type=None),
        make_trip(PULocationID=None),
    ]
    write_landing_file(
        landing,
        JANUARY_TABLE,
        [make_trip(), make_trip(), make_trip(), *edge_case_trips],
    )
    lake.silver.overwrite(read_landing_trips(spark, landing))
    return lake


def zones(spark, values_sql="(1L, 'North'), (2L, NULL)"):
    return spark.sql(
        f"SELECT * FROM VALUES {values_sql} AS zones(location_id, borough)"
    )


def test_build_star_scans_each_fact_key_column_once(spark, stocked):
    with recorded_scans() as scans:
        dimension_counts = star.build_star(stocked, zones(spark))
    scanned_columns = [
        name
        for scan in filter_scans_by_table(scans, stocked.trip_facts)
        for name in scan.columns
    ]
    assert sorted(scanned_columns) == sorted(["trip_key", *star.LINKS])
    assert dimension_counts == {"dates": 365, "zones": 3, "payments": 3}
    with recorded_scans() as scans:
        star.described_trips(stocked, dimension_counts)
    assert not scans


def test_duplicate_and_unknown_zone_trips_join_to_dimensions_after_rerun(
    spark, stocked
):
    for _ in range(2):
        star.build_star(stocked, zones(spark))
    trips_df = star.described_trips(stocked).select(
        "pickup_borough", "dropoff_borough", "method"
    )
    methods = ["card", "card", "card", "other"]
    assert sorted(trips_df.collect()) == [
        ("North", "unknown", method) for method in methods
    ]


def test_missing_dimension_row_counts_one_failure_per_orphaned_trip(
    spark, stocked, monkeypatch
):
    payments_df = star._payments(spark).filter("method <> 'card'")
    monkeypatch.setattr(star, "_payments", lambda _: payments_df)
    with pytest.raises(
        ExpectationsFailed, match=r"^relationships\(payment_key\): 3 failures$"
    ):
        star.build_star(stocked, zones(spark))


def test_duplicate_and_null_zone_ids_fail_build(spark, stocked):
    with pytest.raises(ExpectationsFailed) as exc_info:
        star.build_star(
            stocked, zones(spark, "(1L, 'a'), (1L, 'b'), (NULL, 'c'), (NULL, 'd')")
        )
    assert (
        str(exc_info.value)
        == "unique(location_id): 1 failures; not_null(location_id): 2 failures"
    )


def test_unique_and_not_null_checks_share_one_scan(spark, lake):
    table = lake.mart("ids")
    table.overwrite(spark.sql("SELECT explode(array(1, 1, 1, 2, NULL, NULL)) AS id"))
    results_df = evaluate(table.read(), KEY_TESTS)
    assert results_df.collect() == [
        ("unique", "id", 6, 1, False),
        ("not_null", "id", 6, 2, False),
    ]
    empty_input_results_df = evaluate(table.read().limit(0), KEY_TESTS)
    assert empty_input_results_df.collect() == [
        ("unique", "id", 0, 0, True),
        ("not_null", "id", 0, 0, True),
    ]
    assert len(get_file_scans(results_df)) == 1


def test_weighted_evaluation_matches_row_level_evaluation(spark):
    df = spark.sql("SELECT explode(array(1, 1, 1, 2, NULL, NULL)) AS id")
    expectations = [
        *KEY_TESTS,
        AcceptedValues("id", (2,)),
        Relationship("id", spark.range(2, 3), "id"),
    ]
    weighted_results_df = evaluate(
        df.groupBy("id").count(), expectations, weight=F.col("count")
    )
    assert weighted_results_df.collect() == evaluate(df, expectations).collect()
