"""Calibrated logistic regression on hashed word and character n-grams.

Features are relative n-gram frequencies, normalized separately for each n-gram type. A text's
margin is therefore a sum of mean weights and takes one lookup per n-gram to compute.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from meterlake.llm.words import Words

WORD_NGRAMS = (1, 2)
CHARACTER_NGRAMS = (2, 3, 4)
FEATURE_BITS = 18

EPOCHS = 4
LEARNING_RATE = 0.5
CALIBRATION_FOLDS = 4

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


class TrainingExample(NamedTuple):
    """The sparse feature vector and label of one text."""

    features: np.ndarray
    values: np.ndarray
    is_good: bool


@dataclass(frozen=True)
class QualityModel:
    """Calibrated feature weights and an intercept (the log odds of a text with no features)."""

    weights: np.ndarray
    intercept: float

    def probabilities(self, texts: Sequence[bytes], words: Words) -> np.ndarray:
        """Predict the probability that each UTF-8 text is of good quality."""
        margins = np.full(len(texts), self.intercept)
        for features, starts, counts in _hashed_ngrams(texts, words):
            bounds = np.column_stack([starts, starts + counts]).ravel()
            weights = np.append(self.weights.take(features), np.float32(0))
            sums = np.add.reduceat(weights, bounds, dtype=np.float64)[::2]
            margins += np.where(counts > 0, sums / np.maximum(counts, 1), 0)
        return _sigmoid(margins)


def feature_vectors(
    texts: Sequence[bytes], words: Words
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield a sparse vector of unique feature indices and their values for each text."""
    ngram_groups = list(_hashed_ngrams(texts, words))
    for row in range(len(texts)):
        parts = [
            features[starts[row] :][: counts[row]]
            for features, starts, counts in ngram_groups
        ]
        freqs = np.concatenate(
            [np.full(len(part), 1 / max(len(part), 1)) for part in parts]
        )
        features, inverse_idx = np.unique(np.concatenate(parts), return_inverse=True)
        yield features.astype(np.int32), np.bincount(inverse_idx, freqs).astype(
            np.float32
        )


def fit(examples: Sequence[TrainingExample]) -> QualityModel:
    """Fit the logistic regression and calibrate it on out-of-fold margins.

    ``examples`` should be in random order. If either class has fewer than two examples, the model
    predicts the smoothed fraction of positive examples for every text (0.5 for empty input).
    """
    labels = np.array([example.is_good for example in examples], bool)
    n_pos = int(labels.sum())
    n_neg = int((~labels).sum())
    if min(n_pos, n_neg) < 2:
        return QualityModel(
            np.zeros(1 << FEATURE_BITS, np.float32), np.log((n_pos + 1) / (n_neg + 1))
        )

    folds = np.where(labels, np.cumsum(labels), np.cumsum(~labels)) % CALIBRATION_FOLDS
    margins = np.zeros(len(examples))
    mean_weights = np.zeros(1 << FEATURE_BITS)
    mean_bias = 0.0
    for fold in range(CALIBRATION_FOLDS):
        weights, bias = _fit_adagrad(
            [examples[row] for row in np.flatnonzero(folds != fold)]
        )
        for row in np.flatnonzero(folds == fold):
            margins[row] = bias + weights[examples[row].features] @ examples[row].values
        mean_weights += weights / CALIBRATION_FOLDS
        mean_bias += bias / CALIBRATION_FOLDS
    slope, offset = _platt_scaling(margins, labels)
    return QualityModel(
        (slope * mean_weights).astype(np.float32), slope * mean_bias + offset
    )


def _fit_adagrad(examples: Sequence[TrainingExample]) -> tuple[np.ndarray, float]:
    """Minimise log loss with AdaGrad. The low epoch count is the only regularization."""
    weights = np.zeros(1 << FEATURE_BITS)
    grad_sq_sums = np.full(1 << FEATURE_BITS, 1e-5)
    bias, bias_grad_sq_sum = 0.0, 1.0
    for _ in range(EPOCHS):
        for features, values, is_good in examples:
            active_weights = weights.take(features)
            error = float(_sigmoid(bias + active_weights @ values)) - is_good
            gradient = error * values
            grad_sq_sums[features] = active_sq_sums = (
                grad_sq_sums.take(features) + gradient**2
            )
            weights[features] = active_weights - LEARNING_RATE * gradient / np.sqrt(
                active_sq_sums
            )
            bias_grad_sq_sum += error**2
            bias -= LEARNING_RATE * error / bias_grad_sq_sum**0.5
    return weights, bias


def _platt_scaling(margins: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit a slope and offset mapping margins to log odds (Platt, 1999) with damped Newton steps."""
    n_pos, n_neg = labels.sum(), (~labels).sum()
    targets = np.where(labels, (n_pos + 1) / (n_pos + 2), 1 / (n_neg + 2))
    inputs = np.column_stack([margins, np.ones(len(margins))])

    def loss(params: np.ndarray) -> float:
        logits = inputs @ params
        return float(np.sum(np.logaddexp(0, logits) - targets * logits))

    params = np.array([0.0, np.log((n_pos + 1) / (n_neg + 1))])
    while True:
        probabilities = _sigmoid(inputs @ params)
        hessian = (
            inputs.T * (probabilities * (1 - probabilities))
        ) @ inputs + 1e-9 * np.eye(2)
        step = np.linalg.solve(hessian, inputs.T @ (targets - probabilities))
        while loss(params + step) > loss(params):
            step /= 2
        if loss(params) - loss(params + step) < 1e-9:
            return params
        params += step


def _hashed_ngrams(
    texts: Sequence[bytes], words: Words
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each n-gram type, yield the feature indices and each text's start offset and count."""
    for n in WORD_NGRAMS:
        counts = np.maximum(words.counts - n + 1, 0)
        features = words.ngrams(n).fingerprint & ((1 << FEATURE_BITS) - 1)
        yield features, np.cumsum(counts) - counts, counts

    decoded = [text.decode() for text in texts]
    lengths = np.array([len(text) for text in decoded], np.int64)
    padding = "\0" * max(CHARACTER_NGRAMS)
    code_points = np.frombuffer(
        ("".join(decoded) + padding).encode("utf-32-le"), np.uint32
    )
    hashes = np.ones(len(code_points) - len(padding), np.uint32)
    for n in range(1, max(CHARACTER_NGRAMS) + 1):
        hashes += code_points[n - 1 :][: len(hashes)]
        hashes *= _HASH_MULTIPLIER
        if n in CHARACTER_NGRAMS:
            features = hashes >> (32 - FEATURE_BITS)
            yield features, np.cumsum(lengths) - lengths, np.maximum(lengths - n + 1, 0)


def _sigmoid(logits: np.ndarray | float) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
