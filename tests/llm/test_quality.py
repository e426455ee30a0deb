"""Test the quality classifier on held-out documents."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from meterlake.llm.inputs import read_table
from meterlake.llm.quality import score_quality, train_quality_model
from meterlake.llm.quality_model import FEATURE_BITS, QualityModel, feature_vectors
from meterlake.llm.words import Words
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df


def test_classifier_is_accurate_and_calibrated_on_held_out_documents(spark, larger_dir):
    docs, labels = (
        read_table(spark, larger_dir, name) for name in ("documents", "labels")
    )
    model = train_quality_model(docs, labels.where("doc_id % 2 = 0"))
    held_out = score_quality(
        docs.join(labels.where("doc_id % 2 = 1"), "doc_id"), model
    ).toPandas()
    assert held_out.kept[held_out.quality == 0].mean() < 0.1
    passed_rules = held_out[~held_out.base_failed]
    assert passed_rules.kept[passed_rules.quality == 1].mean() > 0.98
    brier_score = (
        (passed_rules.quality_probability - passed_rules.quality) ** 2
    ).mean()
    assert brier_score < 0.3 * passed_rules.quality.var()
    assert passed_rules.quality_probability.mean() == pytest.approx(
        passed_rules.quality.mean(), abs=0.03
    )


def test_scoring_and_training_use_same_features():
    texts = [(text or "").encode() for text in EDGE_CASE_TEXTS]
    weights = np.random.default_rng(0).normal(size=1 << FEATURE_BITS).astype(np.float32)
    vectors = feature_vectors(texts, Words(texts))
    logits = np.array(
        [0.3 + weights[features] @ values for features, values in vectors]
    )
    probabilities = QualityModel(weights, 0.3).probabilities(texts, Words(texts))
    assert probabilities == pytest.approx(1 / (1 + np.exp(-logits)), abs=1e-6)


def test_falls_back_to_base_rules_without_valid_labels(spark):
    forty_words = " ".join(map(str, range(40)))
    texts = ["a b c d e f g h i j", "a b c d e f g h i", None]
    texts += [
        f"a b c d e {forty_words} a b c d e",
        f"a b c d e {forty_words[2:]} a b c d e",
    ]
    docs = make_documents_df(spark, enumerate(texts))
    labels = [(0, 0), (0, 1), (3, None), (None, 0), (77, 0), (3, 5)]
    model = train_quality_model(
        docs, spark.createDataFrame(labels, "doc_id long, quality int")
    )
    retained_ids = (
        score_quality(docs, model)
        .where("kept")
        .agg(F.sort_array(F.collect_list("doc_id")))
    )
    assert retained_ids.first()[0] == [0, 3]
