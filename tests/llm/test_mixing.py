"""Test source mixing targets against exact arithmetic and check the sampling guarantees."""

import random
from collections import Counter
from fractions import Fraction
from itertools import cycle

import pytest
from pyspark.sql import functions as F

from meterlake.llm.mixing import mix_sources, explode_copies
from meterlake.llm.queries import apply_standard_mix
from tests.llm.corpora import EDGE_CASE_TEXTS, sort_rows, make_random_text, split_words

SCHEMA = "doc_id long, text string, source string"


def compute_exact_targets(source_sizes):
    sources = sorted(source_sizes, key=lambda source: (source is None, source))
    uncapped_weights = dict(zip(sources, cycle([5, 2, 1])))
    targets = {}
    while True:
        remaining_budget = Fraction(3, 2) * sum(source_sizes.values()) - sum(
            targets.values()
        )
        total_weight = sum(uncapped_weights.values())
        quotas = {
            source: remaining_budget * weight / total_weight
            for source, weight in uncapped_weights.items()
        }
        capped_sources = [
            source
            for source, quota in quotas.items()
            if quota > 2 * source_sizes[source]
        ]
        if not capped_sources:
            return targets | quotas
        for source in capped_sources:
            targets[source] = 2 * source_sizes[source]
            del uncapped_weights[source]


def test_sampled_size_per_source_is_within_half_a_document_of_target(spark):
    rng = random.Random(3)
    sources = ["hot"] * 12 + [
        "B",
        "a",
        "a",
        "a",
        "c",
        "c",
        "é",
        "～",
        "😀",
        "",
        None,
        None,
    ]
    rows = [
        (n, make_random_text(rng, rng.randrange(1, 60)), rng.choice(sources))
        for n in range(1500)
    ]
    rows += [
        *((None, text, "a") for text in EDGE_CASE_TEXTS),
        (1, None, "silent"),
        *[(2, "x", "c")] * 3,
    ]
    docs = spark.createDataFrame(rows, SCHEMA)
    mixed = apply_standard_mix(docs)
    result = mixed.collect()
    source_sizes = Counter()
    sampled_sizes = Counter()
    for row in result:
        assert row.size == len(split_words(row.text))
        source_sizes[row.source] += row.size
        sampled_sizes[row.source] += row.size * row.copies

    targets = compute_exact_targets(source_sizes)
    assert len(result) == len(rows)
    for row in result:
        assert row.source_size == source_sizes[row.source]
        assert row.target == pytest.approx(float(targets[row.source]), rel=1e-12)
        assert abs(sampled_sizes[row.source] - row.target) <= 30
        full_epochs = int(row.target // row.source_size) if row.source_size else 0
        assert full_epochs <= row.copies <= min(full_epochs + 1, 2)
    assert explode_copies(mixed).count() == sum(row.copies for row in result)
    assert sort_rows(apply_standard_mix(docs.repartition(5)).collect()) == sort_rows(
        result
    )


def test_sampling_is_weighted_by_quality(spark):
    quality_scores = F.lit([1.0, 4.0, 0.0, float("nan"), None])
    docs = spark.range(20_000).select(
        F.col("id").alias("doc_id"),
        F.lit("word").alias("text"),
        F.when(F.col("id") > 0, "web").otherwise("unlisted").alias("source"),
        (F.col("id") % 5).cast("int").alias("kind"),
    )
    weights = spark.createDataFrame(
        [("web", 1.0), ("absent", 9.0)], "source string, weight double"
    )
    mixed = mix_sources(docs, weights, 0.05, 1, quality_scores[F.col("kind")])
    sample_counts = Counter(row.kind for row in explode_copies(mixed).collect())
    assert set(sample_counts) == {0, 1}
    assert sample_counts.total() == 1000
    assert 3 < sample_counts[1] / sample_counts[0] < 4.6
    assert mixed.filter("source = 'unlisted'").select("target", "copies").collect() == [
        (0, 0)
    ]
