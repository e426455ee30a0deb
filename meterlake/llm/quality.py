"""Score document quality with heuristic rules and a classifier trained on labelled documents.

Scoring is a single pass over Arrow batches and requires no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.llm.batches import as_bytes, with_computed_columns
from meterlake.llm.quality_model import (
    TrainingExample,
    QualityModel,
    feature_vectors,
    fit,
)
from meterlake.llm.words import Words, is_repeated, compute_per_text_keys

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5
SYMBOLS = b"#*$%&|<>"

TRAINING_ROWS = 3000

# Whitespace and UTF-8 continuation bytes. Removing them leaves one byte per word character.
_NOT_WORD_CHARACTERS = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))

_RESULT_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, quality_probability double"
)


def train_quality_model(
    docs: DataFrame, labels: DataFrame, max_rows: int = TRAINING_ROWS, seed: int = 0
) -> QualityModel:
    """Fit the classifier on at most ``max_rows`` full documents, sampled by a hash of their id.

    ``labels`` has ``doc_id`` and ``quality`` (1 for good, 0 for bad). Other values, null ids and
    ids with conflicting labels are ignored. Duplicate ids are resolved by keeping the minimum text.
    Documents that fail the heuristic rules are excluded, since they are rejected regardless of the
    classifier. Features are computed in parallel; training runs in one task on about 15 kB per row.
    """
    sampling_key = F.xxhash64(F.lit(seed), "doc_id")
    sample = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("lowest"), F.max("quality").alias("highest"))
        .filter("lowest = highest")
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
        .orderBy(sampling_key, "doc_id")
        .limit(max_rows)
        .select("doc_id", (F.col("lowest") == 1).alias("is_good"))
    )
    texts = (
        docs.select("doc_id", "text")
        .join(F.broadcast(sample), "doc_id")
        .groupBy(sampling_key.alias("order"), "is_good")
        .agg(F.min("text").alias("text"))
    )
    schema = "features array<int>, values array<float>, base_failed boolean"
    vectors = with_computed_columns(
        texts, [F.make_valid_utf8("text")], schema, _vectorize
    )
    train_df = vectors.filter("NOT base_failed").drop("text")
    model_rows = (
        train_df.groupBy()
        .applyInArrow(_fit, "weights binary, intercept double")
        .collect()
    )
    if not model_rows:
        return fit([])
    return QualityModel(
        np.frombuffer(model_rows[0].weights, np.float32), model_rows[0].intercept
    )


def score_quality(
    docs: DataFrame, model: QualityModel, min_probability: float = 0.5
) -> DataFrame:
    """Add quality metrics and a ``kept`` flag for each ``text``.

    - ``n_words``, ``word_chars``: number of words and total characters in them.
    - ``n_symbols``: number of characters that are in ``SYMBOLS``.
    - ``n_dup_lines``: number of non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: number of words in ``REPEAT_WINDOW``-grams that repeat within the text.
    - ``base_failed``: under ``MIN_WORDS`` words, or over ``MAX_REPEAT_PERCENT`` of them repeated.
    - ``quality_probability``: the classifier's predicted probability.
    - ``kept``: the text passes the rules and its probability is at least ``min_probability``.

    Existing columns with those names are overwritten; all others are preserved. Rows are scored
    independently. Null text is treated as empty and rejected. Invalid UTF-8 is read as U+FFFD.
    """
    # Feature hashing fixes the model size at 1 MB.
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def score_batch(batch: pa.Array) -> dict[str, np.ndarray]:
        texts = as_bytes(batch)
        words = Words(texts)
        metrics = _compute_text_metrics(texts, words)
        probabilities = broadcast_model.value.probabilities(texts, words)
        is_kept = ~metrics["base_failed"] & (probabilities >= min_probability)
        return {**metrics, "kept": is_kept, "quality_probability": probabilities}

    return with_computed_columns(
        docs, [F.make_valid_utf8("text")], _RESULT_SCHEMA, score_batch
    )


def _fit(sample: pa.Table) -> pa.Table:
    rows = zip(sample["features"], sample["values"], sample["is_good"])
    examples = [
        TrainingExample(
            features.values.to_numpy(), values.values.to_numpy(), is_good.as_py()
        )
        for features, values, is_good in rows
    ]
    model = fit([examples[row] for row in np.argsort(sample["order"].to_numpy())])
    return pa.table(
        {"weights": [model.weights.tobytes()], "intercept": [model.intercept]}
    )


def _vectorize(batch: pa.Array) -> dict[str, Sequence]:
    texts = as_bytes(batch)
    words = Words(texts)
    features, values = zip(*feature_vectors(texts, words))
    base_failed = _compute_text_metrics(texts, words)["base_failed"]
    return {"features": features, "values": values, "base_failed": base_failed}


def _compute_text_metrics(
    texts: Sequence[bytes], words: Words
) -> dict[str, np.ndarray]:
    repeat_counts = _count_repeated_words(words)
    too_repetitive = 100 * repeat_counts > MAX_REPEAT_PERCENT * words.counts
    return {
        "n_words": words.counts,
        "word_chars": np.array(
            [len(text.translate(None, _NOT_WORD_CHARACTERS)) for text in texts]
        ),
        "n_symbols": np.array(
            [len(text) - len(text.translate(None, SYMBOLS)) for text in texts]
        ),
        "n_dup_lines": np.array([_count_duplicate_lines(text) for text in texts]),
        "n_repeat_words": repeat_counts,
        "base_failed": (words.counts < MIN_WORDS) | too_repetitive,
    }


def _count_repeated_words(words: Words) -> np.ndarray:
    ngrams = words.ngrams(REPEAT_WINDOW)
    repeated_mask = is_repeated(compute_per_text_keys(ngrams))
    start_indices = (
        words.offsets[ngrams.row[repeated_mask]] + ngrams.start[repeated_mask]
    )
    covered_mask = np.zeros(len(words.rows), bool)
    for offset in range(REPEAT_WINDOW):
        covered_mask[start_indices + offset] = True
    return np.bincount(words.rows[covered_mask], minlength=len(words.counts))


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))
