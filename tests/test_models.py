"""Test exact models against brute-force references and the rest against held-out trips."""

import random
import statistics
from datetime import date, datetime, timedelta
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from meterlake.layers.silver import read_landing_trips, read_reporting_trips
from meterlake.models import (
    anomalies,
    clocks,
    demand,
    detours,
    fares,
    flows,
    predictions,
)
from meterlake.sources.zones import read_zones
from tests import brute_force
from tests.brute_force import group_by_key
from tests.builders import (
    FEBRUARY_TABLE,
    JANUARY_TABLE,
    MARCH_TABLE,
    NAN,
    write_landing_file,
    make_trip,
)
from tests.comparing import assert_same_rows, select

TYPICAL_TRIP_FILTER = "is_valid_trip AND trip_distance > 0 AND trip_distance <= 100 AND seconds BETWEEN 60 AND 10800"
LOCATION_COLUMNS_SQL = "pickup_location_id::BIGINT, dropoff_location_id::BIGINT"


def read_sample_trips(data_dir):
    return pq.read_table(Path(data_dir, f"{JANUARY_TABLE}.parquet")).to_pylist()


def test_fare_model_matches_least_squares_fit(spark, data_dir):
    source_sql = f"FROM silver WHERE {TYPICAL_TRIP_FILTER} AND RatecodeID = 1 AND fare_amount <= 500"
    columns_sql = "[1, trip_distance, seconds / 60, fare_amount]"
    rows_by_month = group_by_key(
        select(data_dir, f"SELECT month, {columns_sql} {source_sql}")
    )
    expected = []
    for (month,), rows in rows_by_month.items():
        features = np.array(rows)[:, :3]
        target = np.array(rows)[:, 3]
        coefficients = np.linalg.lstsq(features, target)[0]
        expected.append(
            (
                month,
                len(rows),
                *coefficients,
                np.sqrt(np.mean((features @ coefficients - target) ** 2)),
            )
        )
    assert_same_rows(fares.fare_model(spark, data_dir).collect(), expected)


def test_fare_model_returns_null_for_rank_deficient_fit(spark, landing):
    write_landing_file(
        landing,
        JANUARY_TABLE,
        [make_trip(minutes=minutes, trip_distance=0.1) for minutes in range(2, 9)],
    )
    write_landing_file(
        landing,
        FEBRUARY_TABLE,
        [make_trip(minutes=3 * n + 1, trip_distance=0.7 * n) for n in range(1, 9)],
    )
    write_landing_file(
        landing,
        MARCH_TABLE,
        [make_trip(minutes=5), make_trip(minutes=9, trip_distance=3.3)],
    )
    fits = sorted(fares.fare_model(spark, landing).collect())
    assert fits == [
        (*month, None, None, None, None) for month in [("01", 7), ("02", 8), ("03", 2)]
    ]


def test_daily_fare_index_uses_full_year_fit(spark, data_dir):
    source_sql = f"FROM reported WHERE {TYPICAL_TRIP_FILTER} AND RatecodeID = 1 AND fare_amount <= 500"
    columns_sql = "[1, trip_distance, seconds / 60, fare_amount]"
    rows_by_day = group_by_key(
        select(data_dir, f"SELECT pickup_date, {columns_sql} {source_sql}")
    )
    year_rows = np.array(
        [row for rows in rows_by_day.values() for row in rows]
    ).reshape(-1, 4)
    coefficients = np.linalg.lstsq(year_rows[:, :3], year_rows[:, 3])[0]
    expected = []
    for (day,), rows in rows_by_day.items():
        *feature_sums, total_fare = np.sum(rows, axis=0)
        expected.append(
            (day, len(rows), 100 * total_fare / (feature_sums @ coefficients))
        )
    actual = fares.daily_fare_index(spark, data_dir).collect()
    assert_same_rows([row[:3] for row in actual], expected)


def test_detects_tariff_change_dates_and_ignores_distance_shift(spark, landing):
    rng = random.Random(6)
    trips = []
    for day in range(60):
        multiplier = 1.0 if day < 20 else 1.1 if day < 45 else 1.045
        for _ in range(20):
            miles = rng.uniform(1, 3 if day < 32 else 6)
            minutes = rng.randint(5, 30)
            fare = multiplier * (3 + 2.5 * miles + 0.5 * minutes)
            pickup = datetime(2023, 1, 1, 9) + timedelta(day)
            trips.append(
                make_trip(pickup, minutes, trip_distance=miles, fare_amount=fare)
            )
    write_landing_file(landing, JANUARY_TABLE, trips)
    changes_df = fares.daily_fare_index(spark, landing).where("is_tariff_change")
    assert dict(
        changes_df.select("pickup_date", "step_pct").collect()
    ) == pytest.approx({date(2023, 1, 21): 10, date(2023, 2, 15): -5}, abs=0.3)


def test_trimmed_fares_match_brute_force(spark, data_dir):
    source_sql = "FROM reported WHERE isfinite(fare_amount)"
    fares_by_zone = group_by_key(
        select(data_dir, f"SELECT pickup_location_id::BIGINT, fare_amount {source_sql}")
    )
    expected = [
        (*zone, *brute_force.compute_trimmed_stats(values))
        for zone, values in fares_by_zone.items()
    ]
    assert_same_rows(fares.fare_outlier_trimming(spark, data_dir).collect(), expected)


def test_zone_ranks_match_brute_force(spark, data_dir):
    edges = select(
        data_dir, f"SELECT {LOCATION_COLUMNS_SQL}, count(*) FROM reported GROUP BY ALL"
    )
    expected = [
        (
            zone,
            *(
                sum(edge[2] for edge in edges if edge[endpoint] == zone)
                for endpoint in (0, 1)
            ),
            score,
        )
        for zone, score in brute_force.compute_pagerank(edges).items()
    ]
    assert_same_rows(flows.zone_flow_rank(spark, data_dir).collect(), expected)


def test_travel_times_match_brute_force(spark, data_dir):
    zone_ids = {
        zone for (zone,) in select(data_dir, "SELECT location_id FROM taxi_zones")
    }
    durations_by_route = group_by_key(
        select(data_dir, f"SELECT {LOCATION_COLUMNS_SQL}, seconds FROM reported")
    )
    direct_times = {
        route: statistics.median_low(seconds)
        for route, seconds in durations_by_route.items()
        if len(seconds) >= 3 and len(zone_ids.intersection(route)) == 2
    }
    paths = brute_force.compute_shortest_paths(
        [(*route, cost) for route, cost in direct_times.items()]
    )
    expected = [(*path, direct_times.get(path[:2])) for path in paths]
    assert_same_rows(flows.zone_travel_times(spark, data_dir).collect(), expected)


def test_predicts_duration_in_range_for_every_typical_march_trip(spark, data_dir):
    predicted = predictions.trip_duration_model(spark, data_dir).collect()
    columns_sql = (
        f"pickup_datetime, {LOCATION_COLUMNS_SQL}, trip_distance, seconds / 60"
    )
    expected = select(
        data_dir,
        f"SELECT {columns_sql} FROM silver WHERE month = '03' AND {TYPICAL_TRIP_FILTER}",
    )
    assert_same_rows([row[:-1] for row in predicted], expected)
    assert all(1 <= row.predicted_minutes <= 180 for row in predicted)


@pytest.mark.parametrize("tables", ["sample_dir", "larger_dir"])
def test_duration_model_halves_mae_of_mean_baseline(spark, tables, request):
    data_dir = request.getfixturevalue(tables)
    training_sql = f"FROM silver WHERE month < '03' AND {TYPICAL_TRIP_FILTER}"
    [(mean,)] = select(data_dir, f"SELECT avg(seconds / 60) {training_sql}")
    march_pdf = predictions.trip_duration_model(spark, data_dir).toPandas()
    mae = (march_pdf.predicted_minutes - march_pdf.actual_minutes).abs().mean()
    assert mae <= 0.5 * (mean - march_pdf.actual_minutes).abs().mean()


def test_predicts_cash_probability_for_every_valid_march_trip(spark, data_dir):
    scored = predictions.cash_payment_model(spark, data_dir).collect()
    is_cash_sql = "CASE payment_type WHEN 2 THEN true WHEN 1 THEN false END"
    columns_sql = (
        f"pickup_datetime, {LOCATION_COLUMNS_SQL}, trip_distance, {is_cash_sql}"
    )
    expected = select(
        data_dir,
        f"SELECT {columns_sql} FROM silver WHERE month = '03' AND is_valid_trip",
    )
    assert_same_rows([row[:-1] for row in scored], expected)
    assert all(0 <= row.cash_probability <= 1 for row in scored)


@pytest.mark.parametrize("tables", ["sample_dir", "larger_dir"])
def test_cash_model_meets_minimum_auc(spark, tables, request):
    scored_df = predictions.cash_payment_model(spark, request.getfixturevalue(tables))
    labeled_pdf = scored_df.where("is_cash IS NOT NULL").toPandas()
    ranks = labeled_pdf.cash_probability.rank()
    cash_count = labeled_pdf.is_cash.sum()
    concordant_pairs = (
        ranks[labeled_pdf.is_cash].sum() - cash_count * (cash_count + 1) / 2
    )
    assert concordant_pairs / (cash_count * (len(labeled_pdf) - cash_count)) >= 0.6


@pytest.mark.parametrize(
    "history",
    [
        [],
        [make_trip()],
        [make_trip(payment_type=2), make_trip(minutes=30, payment_type=2)],
    ],
)
def test_predictions_handle_degenerate_training_data(
    spark, landing, sample_dir, history
):
    write_landing_file(landing, JANUARY_TABLE, history)
    write_landing_file(landing, MARCH_TABLE, [make_trip(PULocationID=12345)])
    split = predictions.split_at_month(read_landing_trips(spark, landing), 3)
    assert 1 <= predictions.predict_durations(*split).first().predicted_minutes <= 180
    scored_df = predictions.predict_cash(*split, read_zones(spark, sample_dir))
    assert 0 <= scored_df.first().cash_probability <= 1


def test_predictions_capture_route_effects(spark, landing, sample_dir):
    slow_cash_trip = make_trip(minutes=20, payment_type=2, DOLocationID=901)
    fast_card_trip = make_trip(minutes=5, DOLocationID=902)
    write_landing_file(landing, JANUARY_TABLE, [slow_cash_trip, fast_card_trip] * 1500)
    write_landing_file(
        landing,
        MARCH_TABLE,
        [slow_cash_trip, fast_card_trip, make_trip(DOLocationID=903)],
    )
    split = predictions.split_at_month(read_landing_trips(spark, landing), 3)

    durations = sorted(predictions.predict_durations(*split).collect())
    assert [row.predicted_minutes for row in durations] == pytest.approx(
        [20, 5, 10], rel=0.05
    )
    scored = sorted(
        predictions.predict_cash(*split, read_zones(spark, sample_dir)).collect()
    )
    cash_score, card_score, unseen_score = (row.cash_probability for row in scored)
    assert card_score < 0.2 < unseen_score < 0.8 < cash_score


@pytest.mark.parametrize("tables", ["sample_dir", "larger_dir", "awkward_dir"])
def test_kmeans_converges_with_low_inertia(spark, tables, request):
    data_dir = request.getfixturevalue(tables)
    pickups_sql = (
        "SELECT pickup_location_id::BIGINT, hour(pickup_datetime) FROM reported"
    )
    hourly_counts = {
        zone: np.bincount(hours, minlength=24)
        for (zone,), hours in sorted(
            group_by_key(select(data_dir, pickups_sql)).items()
        )
        if len(hours) >= 20
    }
    zones = sorted(demand.zone_demand_clusters(spark, data_dir).collect())
    assert [row[:3] for row in zones] == [
        (zone, n.sum(), n.argmax()) for zone, n in hourly_counts.items()
    ]

    labels = np.array([row.cluster for row in zones])
    assert list(dict.fromkeys(labels)) == [1, 2, 3, 4]
    profiles = np.array([n / n.sum() for n in hourly_counts.values()])
    centroids = np.array(
        [profiles[labels == label].mean(axis=0) for label in (1, 2, 3, 4)]
    )
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(labels)), labels - 1]
    assert (assigned_distances <= distances.min(axis=1) + 1e-9).all()
    assert (assigned_distances**2).sum() <= 0.8 * (
        (profiles - profiles.mean(axis=0)) ** 2
    ).sum()


@pytest.mark.parametrize(
    ("hours", "clusters"),
    [
        ([], []),
        ([8, 8], [1, 1]),
        ([9, 8, 9, 7], [1, 2, 1, 3]),
        ([8] * 30 + [1, 2, 3], [1] * 30 + [2, 3, 4]),
    ],
)
def test_cluster_count_is_limited_by_distinct_profiles(spark, landing, hours, clusters):
    trips = [
        make_trip(datetime(2023, 1, 2, hour), PULocationID=zone)
        for zone, hour in enumerate(hours)
    ]
    write_landing_file(landing, JANUARY_TABLE, trips * 20)
    zones = sorted(demand.zone_demand_clusters(spark, landing).collect())
    assert [zone.cluster for zone in zones] == clusters


def test_forecast_beats_seasonal_naive_baseline(spark, data_dir):
    counts_sql = "SELECT pickup_location_id::BIGINT, pickup_date, count(*) FROM reported GROUP BY ALL"
    counts = {(zone, day): trips for zone, day, trips in select(data_dir, counts_sql)}
    start = date(2023, 3, 18)
    grid = [
        (zone, start + timedelta(offset))
        for (zone,) in sorted(select(data_dir, "SELECT location_id FROM taxi_zones"))
        for offset in range(14)
    ]
    rows = sorted(demand.zone_demand_forecast(spark, data_dir).collect())
    assert [row[:3] for row in rows] == [(*key, counts.get(key, 0)) for key in grid]
    assert all(0 <= row.forecast_trips < 1e6 for row in rows)

    if len(grid) > 1000:
        last_week = [
            (zone, start + timedelta((day - start).days % 7 - 7)) for zone, day in grid
        ]
        baseline = [counts.get(key, 0) for key in last_week]
        actual, forecast = np.array([row[2:] for row in rows]).T
        assert ((forecast - actual) ** 2).sum() <= 0.9 * (
            (baseline - actual) ** 2
        ).sum()


def test_forecast_does_not_use_future_data(spark, sample_dir):
    trips_df = read_reporting_trips(spark, sample_dir)
    zones_df = read_zones(spark, sample_dir)
    forecasts = [
        demand.forecast_pickups(input_df, zones_df).drop("actual_trips").collect()
        for input_df in (trips_df, trips_df.where("pickup_date < DATE '2023-03-18'"))
    ]
    assert_same_rows(*forecasts)


def test_forecast_ignores_single_day_spike_of_duplicates(spark, landing, awkward_dir):
    days = [datetime(2023, 2, 1, 9) + timedelta(day) for day in range(45)]
    baseline_trips = [
        make_trip(day, PULocationID=zone) for day in days for zone in (1, 2)
    ] * 10
    write_landing_file(
        landing, FEBRUARY_TABLE, baseline_trips + [make_trip(days[20])] * 5000
    )
    forecast_df = demand.forecast_pickups(
        read_reporting_trips(spark, landing), read_zones(spark, awkward_dir)
    )
    for row in forecast_df.where("location_id IN (1, 2)").collect():
        assert row.forecast_trips == pytest.approx(10, rel=0.05)


@pytest.mark.parametrize("opening_day", [11, 15])
def test_new_zone_forecast_matches_observed_volume(spark, sample_dir, opening_day):
    # Add a synthetic zone with 200 trips per day to the existing zones.
    new_trips_df = spark.range(200 * (32 - opening_day)).selectExpr(
        "9999D AS pickup_location_id",
        f"date_add(DATE '2023-03-{opening_day}', int(id / 200)) AS pickup_date",
    )
    existing_trips_df = read_reporting_trips(spark, sample_dir).select(
        new_trips_df.columns
    )
    zones_df = (
        read_zones(spark, sample_dir)
        .select("location_id")
        .union(spark.range(9999, 10_000))
    )
    before_pdf, after_pdf = (
        demand.forecast_pickups(trips_df, zones_df).toPandas()
        for trips_df in (existing_trips_df, existing_trips_df.union(new_trips_df))
    )
    is_new = after_pdf.location_id == 9999
    # Weekdays with no history for this zone may fall back to the fleet-wide pattern.
    seen_weekday = after_pdf.pickup_date.map(
        lambda day: (day.day - 11) % 7 >= opening_day - 11
    )
    assert after_pdf.forecast_trips[is_new & seen_weekday].to_numpy() == pytest.approx(
        200, rel=0.01
    )
    assert after_pdf.forecast_trips[is_new].to_numpy() == pytest.approx(200, rel=0.3)
    assert after_pdf.forecast_trips[~is_new].sum() == pytest.approx(
        before_pdf.forecast_trips.sum()
    )


def test_every_non_blank_trip_has_finite_anomaly_score(spark, data_dir):
    scored_df = anomalies.trip_anomaly_scores(spark, data_dir)
    is_scored_sql = "anomaly_score >= 0 AND anomaly_score < double('inf') AND is_anomaly IS NOT NULL"
    is_blank_sql = (
        "coalesce(trip_distance, fare_amount) IS NULL AND pickup_datetime IS NULL"
    )
    valid_df = scored_df.where(
        f"IF({is_blank_sql}, is_anomaly IS NULL, {is_scored_sql})"
    )
    assert [(valid_df.count(),)] == select(data_dir, "SELECT count(*) FROM silver")


def test_detects_recurring_anomalies_that_dominate_their_peer_groups(spark, larger_dir):
    scored_pdf = anomalies.trip_anomaly_scores(spark, larger_dir).toPandas()
    flagged = scored_pdf.is_anomaly.astype(float)
    assert (
        flagged[
            (scored_pdf.trip_distance == 0) & (scored_pdf.fare_amount >= 100)
        ].mean()
        >= 0.9
    )
    assert flagged[scored_pdf.fare_amount >= 1000].mean() == 1
    assert flagged[scored_pdf.is_valid_trip].mean() < 0.02


def test_detects_injected_anomalies_with_few_false_positives(
    spark, landing, larger_dir
):
    # Synthetic anomalies that all pass the validation rules.
    trips_by_aspect = {
        "fare": make_trip(fare_amount=95.0, total_amount=97.0),
        "duration": make_trip(minutes=400),
        "distance": make_trip(trip_distance=4000.0, minutes=600),
        "speed": make_trip(trip_distance=4000.0),
        "price": make_trip(
            trip_distance=0.0, fare_amount=150.0, total_amount=152.0, RatecodeID=5
        ),
        "tip": make_trip(tip_amount=60.0, total_amount=70.0),
        "surcharges": make_trip(total_amount=NAN),
        "date": make_trip("2008-11-01 08:00"),
    }
    injected_trips = [
        {**trip, "store_and_fwd_flag": aspect}
        for aspect, trip in trips_by_aspect.items()
    ]
    write_landing_file(
        landing, JANUARY_TABLE, read_sample_trips(larger_dir) + injected_trips
    )
    silver_df = read_landing_trips(spark, landing)
    scored_df = anomalies.score_trips(
        silver_df, anomalies.fit_baselines(silver_df)
    ).where("is_valid_trip")
    detected_df = scored_df.where(
        "is_anomaly AND store_and_fwd_flag = strangest_aspect"
    )
    assert {row.strangest_aspect for row in detected_df.collect()} == set(
        trips_by_aspect
    )
    assert scored_df.agg(F.avg(F.col("is_anomaly").cast("int"))).first()[0] < 0.02


def test_clock_repair_restores_original_dates(spark, landing, larger_dir):
    trips = read_sample_trips(larger_dir)
    expected_dates = {}
    for index, trip in enumerate(random.Random(5).sample(trips, 300)):
        pickup = trip["tpep_pickup_datetime"]
        dropoff = trip["tpep_dropoff_datetime"]
        if pickup and dropoff and pickup.year == 2023:
            # Simulate a clock reset, tagged with a unique vendor ID; some affect only the pickup.
            clock_offset = pickup.date() - date(2001, 1, 1)
            trip.update(
                VendorID=1000 + index, tpep_pickup_datetime=pickup - clock_offset
            )
            trip["tpep_dropoff_datetime"] = (
                dropoff - clock_offset if index % 5 else dropoff
            )
            expected_dates[1000 + index] = pickup.date()
    write_landing_file(landing, JANUARY_TABLE, trips)
    repaired = (
        clocks.clock_reset_repair(spark, landing).where("VendorID >= 1000").collect()
    )
    assert sorted(row.VendorID for row in repaired) == sorted(expected_dates)
    assert {row.evidence for row in repaired} == {"neighbours", "dropoff"}
    assert (
        statistics.fmean(
            row.pickup_date == expected_dates[row.VendorID] for row in repaired
        )
        > 0.95
    )


def test_clock_repair_reports_evidence_and_restores_reporting_year_revenue(
    spark, landing
):
    january_trips = [
        make_trip("2023-01-20 23:50"),
        make_trip("2031-01-01 00:05", total_amount=30.0),
        make_trip(
            "2001-01-01 00:00", tpep_dropoff_datetime=datetime(2023, 1, 20, 23, 59)
        ),
        make_trip(tpep_pickup_datetime=None),
    ]
    write_landing_file(landing, JANUARY_TABLE, january_trips)
    write_landing_file(
        landing,
        FEBRUARY_TABLE,
        [make_trip("2005-06-01 07:00", tpep_dropoff_datetime=None)],
    )
    repaired_df = clocks.clock_reset_repair(spark, landing)
    assert sorted(
        repaired_df.select("evidence", "pickup_datetime", "is_valid_trip").collect()
    ) == [
        ("dropoff", datetime(2023, 1, 20, 23, 49), True),
        ("file_month", datetime(2023, 2, 15, 7), False),
        ("neighbours", datetime(2023, 1, 21, 0, 5), True),
    ]
    assert sorted(clocks.clock_repaired_revenue(spark, landing).collect()) == [
        (date(2023, 1, 20), 2, 24.0, 1, 12.0),
        (date(2023, 1, 21), 1, 30.0, 1, 30.0),
    ]


def test_clock_repair_covers_exactly_the_implausible_pickups(spark, data_dir):
    is_implausible_sql = "abs(pickup_date - ('2023-' || month || '-15')::DATE) > 120"
    repaired = clocks.clock_reset_repair(spark, data_dir).collect()
    expected = select(
        data_dir,
        f"SELECT month, pickup_datetime FROM silver WHERE {is_implausible_sql}",
    )
    assert_same_rows([(row.month, row.stamped_pickup) for row in repaired], expected)
    for row in repaired:
        assert abs(row.pickup_date - date(2023, int(row.month), 15)).days <= 121


def test_tariff_change_is_null_when_step_is_within_noise(spark, landing):
    rng = random.Random(7)
    trips = []
    for day in range(30):
        miles = rng.uniform(1, 6)
        minutes = rng.randint(5, 30)
        fare = (3 + 2.5 * miles + 0.5 * minutes) * (1.3 if day % 2 else 0.7)
        pickup = datetime(2023, 1, 1, 9) + timedelta(day)
        trips.append(make_trip(pickup, minutes, trip_distance=miles, fare_amount=fare))
    write_landing_file(landing, JANUARY_TABLE, trips)
    daily_rows = fares.daily_fare_index(spark, landing).collect()
    assert {row.is_tariff_change for row in daily_rows} == {None}


def test_detects_injected_detours_in_lognormal_noise(spark, landing):
    rng = random.Random(8)
    routes = [
        (2, 0.1, 3000),
        (3, 0.4, 3000),
        *((zone, 0.2, 4) for zone in range(9, 200)),
    ]
    baseline_trips = [
        make_trip(
            trip_distance=round(rng.lognormvariate(1.5, sigma), 2), DOLocationID=zone
        )
        for zone, sigma, count in routes
        for _ in range(count)
    ]
    # Synthetic detours, plus a trip on a route with no other trips.
    injected_trips = [
        make_trip(VendorID=91, trip_distance=9.0),
        make_trip(VendorID=92, trip_distance=150.0, minutes=240, DOLocationID=3),
        make_trip(VendorID=93, DOLocationID=4),
    ]
    write_landing_file(landing, JANUARY_TABLE, baseline_trips + injected_trips)
    verdicts = (
        detours.route_detours(spark, landing).select("vendor_id", "verdict").collect()
    )
    assert set(verdicts) - {(1, "detour")} == {
        (91, "detour"),
        (92, "detour"),
        (93, "not_judged"),
    }
    assert verdicts.count((1, "detour")) < 0.001 * len(baseline_trips)


def test_predictions_have_no_leakage_from_targets_or_amounts(spark, sample_dir):
    train_df, test_df = predictions.split_at_month(
        read_landing_trips(spark, sample_dir), 3
    )
    test_df = predictions.filter_ordinary_trips(test_df).drop("minutes")
    amount_columns = [
        name for name in test_df.columns if name.endswith(("amount", "fee", "charge"))
    ]
    amount_overrides = dict.fromkeys(amount_columns, F.lit(77.0))
    target_overrides = {
        "dropoff_datetime": F.expr("pickup_datetime + INTERVAL 33 MINUTE"),
        "trip_duration_minutes": F.lit(33.0),
        "payment_type": F.lit(2.0),
    }
    splits = [
        (train_df, test_df),
        (
            train_df.withColumns(amount_overrides),
            test_df.withColumns(amount_overrides | target_overrides),
        ),
    ]
    zones_df = read_zones(spark, sample_dir)
    for predict in (
        predictions.predict_durations,
        partial(predictions.predict_cash, zones=zones_df),
    ):
        original, perturbed = (
            sorted(row[-1] for row in predict(*split).collect()) for split in splits
        )
        assert perturbed == pytest.approx(original)
