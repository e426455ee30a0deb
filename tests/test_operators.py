"""Test the generic operators against brute-force references, above and below their size limits."""

import itertools
import math
import random
import statistics

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from meterlake.operators import expectations, graphs, skew
from meterlake.operators.bitmaps import bitmap_might_contain
from meterlake.operators.medians import compute_middle_values
from meterlake.operators.running import running_totals
from meterlake.operators.trimming import trim_outliers
from meterlake.operators.upsert import upsert
from meterlake.session import temporary_settings
from tests import brute_force
from tests.builders import INF, NAN
from tests.comparing import assert_same_rows


def make_df(spark, rows, *columns):
    return spark.createDataFrame(pa.table(dict(zip(columns, zip(*rows)))))


def make_grouped_values_df(spark, groups):
    rows = [(name, value) for name, values in groups.items() for value in values]
    return make_df(spark, rows, "name", "x")


def filter_finite(values):
    return [value for value in values if value is not None and math.isfinite(value)]


@pytest.mark.parametrize("sort_limit", [1_000_000, 3])
def test_low_and_high_medians_are_exact(spark, sort_limit):
    rng = random.Random(1)
    groups = {
        "single": [4.0],
        "far apart": [-1e300, 1e300],
        "mostly one value": [5.0] * 500 + [rng.uniform(0, 10) for _ in range(400)],
        "within one bucket": [100 + rng.random() * 1e-9 for _ in range(400)],
        "nested clusters": [1 + 2.0**-power for power in range(8, 50)],
        "around zero": [-0.0, 0.0, 5e-324, -5e-324, 1e-9, -1e-9],
        "with gaps": [None, NAN, INF, -INF, 1.0, 2.0, 7.0],
        "nothing finite": [None, NAN],
        **{
            f"{size} values": [rng.gauss(0, 0.02) for _ in range(size)]
            for size in range(2, 40)
        },
    }
    actual_df = compute_middle_values(
        make_grouped_values_df(spark, groups), ["name"], "x", sort_limit
    )
    assert sorted(actual_df.collect()) == sorted(
        (
            name,
            len(finite_values),
            statistics.median_low(finite_values),
            statistics.median_high(finite_values),
        )
        for name, values in groups.items()
        if (finite_values := filter_finite(values))
    )


def test_running_totals_accumulate_across_range_partitions(spark):
    rows = [("hot", step, step % 7) for step in range(900)] + [
        ("cold", 5, 2),
        ("cold", 1, 3),
    ]
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        actual_df = running_totals(
            make_df(spark, rows, "key", "step", "n"), ["key"], "step", ["n"]
        )
    sums = list(itertools.accumulate(step % 7 for step in range(900)))
    expected = [
        ("hot", step, running_sum, sums[-1]) for step, running_sum in enumerate(sums)
    ]
    expected += [("cold", 1, 3, 5), ("cold", 5, 5, 5)]
    assert_same_rows(
        actual_df.select("key", "step", "n_so_far", "n_total").collect(), expected
    )


def test_trim_outliers_matches_iterative_brute_force(spark):
    rng = random.Random(2)
    groups = {
        "single": [9.0],
        "constant": [0.1] * 50,
        "cents": [round(rng.lognormvariate(2.5, 0.8), 2) for _ in range(2000)],
        "one per pass": [1.0] * 30 + [10.0**power for power in range(1, 60)],
        "cuts inside cells": [5000 + rng.expovariate(0.02) for _ in range(500)],
        "finer than cents": [rng.gauss(-1, 0.004) for _ in range(1500)],
        "with gaps": [None, NAN, INF, 3.0, 4.0],
        "nothing finite": [NAN],
    }
    expected = [
        (name, *brute_force.compute_trimmed_stats(finite_values))
        for name, values in groups.items()
        if (finite_values := filter_finite(values))
    ]
    assert_same_rows(
        trim_outliers(make_grouped_values_df(spark, groups), "name", "x").collect(),
        expected,
    )


def test_page_rank_matches_linear_system_solution(spark):
    rng = random.Random(3)
    edges = [
        (rng.randrange(12), rng.randrange(15), rng.randint(1, 9)) for _ in range(40)
    ]
    edges += [(20, 21, 1), (21, 20, 5), (22, 22, 10**12)]
    scores_df = graphs.page_rank(
        make_df(spark, edges, "origin", "destination", "weight")
    )
    assert dict(scores_df.collect()) == pytest.approx(
        brute_force.compute_pagerank(edges), abs=1e-11
    )


def test_page_rank_converges_with_mostly_dangling_nodes(spark):
    edges = [(0, node, node) for node in range(1, 60)]
    scores_df = graphs.page_rank(
        make_df(spark, edges, "origin", "destination", "weight")
    )
    assert dict(scores_df.collect()) == pytest.approx(
        brute_force.compute_pagerank(edges), abs=1e-11
    )


def test_page_rank_handles_graph_too_large_to_broadcast(spark, monkeypatch):
    monkeypatch.setattr(skew, "BROADCAST_ROW_LIMIT", 0)
    edges = [(1, 1, 2), (1, 2, 3), (1, 3, 1), (2, 1, 4), (2, 2, 4), (2, 3, 1)]
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        scores_df = graphs.page_rank(
            make_df(spark, edges, "origin", "destination", "weight")
        )
    assert dict(scores_df.collect()) == pytest.approx(
        brute_force.compute_pagerank(edges), abs=1e-11
    )


def test_shortest_paths_match_dijkstra(spark):
    rng = random.Random(4)
    pairs = rng.sample(list(itertools.permutations(range(12), 2)), 40)
    edges = [(*pair, rng.choice([0, 1, 1, 2, 9])) for pair in pairs] + [
        (20, 21, 10**12)
    ]
    edges_df = make_df(spark, edges, "origin", "destination", "cost")
    paths_df = graphs.find_shortest_paths(edges_df)
    assert sorted(paths_df.collect()) == sorted(
        brute_force.compute_shortest_paths(edges)
    )


def test_upsert_handles_null_keys_and_values(spark):
    target_df = make_df(spark, [(None, 1), ("kept", 2), ("changed", 3)], "key", "n")
    updates_df = make_df(
        spark, [(None, 10), ("changed", None), ("added", 40)], "key", "n"
    )
    merged = upsert(target_df, updates_df, ["key"]).collect()
    assert_same_rows(
        merged, [(None, 10), ("kept", 2), ("changed", None), ("added", 40)]
    )


def test_expectations_count_failures(spark):
    df = make_df(spark, [(1.0,), (1.0,), (1.0,), (2.0,), (NAN,), (None,), (None,)], "x")
    parent_df = make_df(spark, [(1,), (1,), (None,)], "id")
    checks = [
        expectations.Unique("x"),
        expectations.NotNull("x"),
        expectations.AcceptedValues("x", (1, 2, NAN)),
        expectations.Relationship("x", parent_df, "id"),
    ]
    assert sorted(expectations.evaluate(df, checks).collect()) == [
        ("accepted_values", "x", 7, 0, True),
        ("not_null", "x", 7, 2, False),
        ("relationships", "x", 7, 2, False),
        ("unique", "x", 7, 1, False),
    ]


def test_salted_join_distributes_hot_key_and_preserves_rows(spark):
    df = spark.range(6000).select(
        "id", F.expr("IF(id < 5000, -1, id) AS key"), skew.salt("id")
    )
    joined_df = skew.salted_join(df, df.groupBy("key").agg(skew.collect_salts()), "key")
    assert sorted(row.id for row in joined_df.collect()) == list(range(6000))
    assert df.groupBy("key", "salt").count().filter("count > 25").isEmpty()


def test_broadcast_if_small_respects_row_limit(spark):
    df = spark.range(3)
    assert skew.broadcast_if_small(df, skew.BROADCAST_ROW_LIMIT + 1) is df
    assert skew.broadcast_if_small(df, 3) is not df


@pytest.mark.parametrize(
    ("members", "words", "most"), [(0, 8, 0), (500, 999, 700), (500, 1, 9000)]
)
def test_bitmap_has_no_false_negatives_and_bounded_false_positives(
    spark, members, words, most
):
    id_hash = F.xxhash64("id")
    condition = bitmap_might_contain(
        id_hash, spark.range(members).select(id_hash), words
    )
    matched_ids = {row.id for row in spark.range(9000).filter(condition).collect()}
    assert matched_ids >= set(range(members))
    assert len(matched_ids) <= most
