"""Tests for dashboard formatting, SQL views and the JDBC export."""

import pytest

from meterlake.layers.gold import daily_revenue, scratch_lake_with_silver
from meterlake.layers.silver import read_landing_trips, read_reporting_trips
from meterlake.plans.increments import monthly_refresh_incremental
from meterlake.quality.table_tests import layer_reconciliation
from meterlake.serving import dashboard, views
from meterlake.serving.publishing import publish_silver
from meterlake.sources.jdbc import Database
from tests.builders import FEBRUARY_TABLE, JANUARY_TABLE, write_landing_file, make_trip
from tests.comparing import assert_same_rows, select


@pytest.fixture
def mart(spark, landing):
    high_fare_trip = make_trip(
        fare_amount=2459.01, total_amount=1234.56, trip_distance=2467.0, tip_amount=None
    )
    write_landing_file(
        landing,
        JANUARY_TABLE,
        [high_fare_trip] * 1000 + [make_trip("2023-01-11 08:00", total_amount=7.8)],
    )
    return daily_revenue(read_reporting_trips(spark, landing))


def test_headline_metrics_round_half_up_and_only_totals_use_thousands_separators(mart):
    metrics = dashboard.headline_figures(mart).first()
    assert metrics[4:] == ("$1,234,567.80", "1,001", "$1234.51", "1234.50 millas")


def test_dates_sort_ascending_in_revenue_series_and_descending_in_detail_table(mart):
    assert [
        row.pickup_date.day for row in dashboard.revenue_series(mart).collect()
    ] == [10, 11]
    assert [row.pickup_date.day for row in dashboard.detail_table(mart).collect()] == [
        11,
        10,
    ]


def test_jdbc_database_repr_hides_password():
    # Dummy URL and credentials.
    database = Database(
        "jdbc:postgresql://db.invalid/marts?password=made-up", "analyst", "made-up"
    )
    assert "made-up" not in repr(database)


def test_sql_over_views_matches_published_mart(spark, sample_dir):
    statement = """SELECT pickup_date, count(*), round(sum(total_amount), 2)
                   FROM staging_trips
                   WHERE is_valid_trip AND year(pickup_date) = 2023
                   GROUP BY pickup_date"""
    daily_df = views.run_sql(scratch_lake_with_silver(spark, sample_dir), statement)
    published_sql = "SELECT pickup_date, total_trips, total_revenue FROM published_mart"
    assert_same_rows(daily_df.collect(), select(sample_dir, published_sql))
    assert not spark.catalog.tableExists("staging_trips")


@pytest.mark.parametrize("query", [layer_reconciliation, monthly_refresh_incremental])
def test_scratch_lake_run_does_not_modify_user_table(spark, sample_dir, query):
    session = spark.newSession()
    session.sql(f"CREATE DATABASE {query.__name__}")
    session.catalog.setCurrentDatabase(query.__name__)
    session.range(3).write.saveAsTable("gold_daily_revenue")
    query(session, sample_dir)
    assert sorted(session.table("gold_daily_revenue").collect()) == [(0,), (1,), (2,)]


def test_publish_silver_drops_stale_months_and_rejects_unrelated_directories(
    spark, landing, tmp_path
):
    for table in (JANUARY_TABLE, FEBRUARY_TABLE):
        write_landing_file(landing, table, [make_trip()])
    silver_df = read_landing_trips(spark, landing)
    location = str(tmp_path / "it's silver")
    for df, expected_months in [
        (silver_df, ["01", "02"]),
        (silver_df.filter("month = '02'"), ["02"]),
    ]:
        publish_silver(df, "shared_trips", location, "orc")
        reader_session = spark.newSession()
        assert (
            sorted(row.month for row in reader_session.table("shared_trips").collect())
            == expected_months
        )
        assert reader_session.read.orc(location).count() == len(expected_months)
    with pytest.raises(FileExistsError):
        publish_silver(silver_df, "shared_trips", landing)
