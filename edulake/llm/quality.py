"""Document quality classifier using a support vector machine with naive Bayes features (NBSVM).

N-gram indicators are scaled by their log-count ratio between the classes (Wang and Manning,
"Baselines and bigrams", ACL 2012), and a linear model with hinge loss is fitted by dual coordinate
descent (Hsieh, Chang, Lin, Keerthi and Sundararajan, ICML 2008). Features are word n-grams and word
shape n-grams. Shapes capture all-caps text, symbols and repetition even for out-of-vocabulary words.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from edulake.llm.arrays import Ragged, run_starts, make_batched_udf
from edulake.llm.training import training_sample
from edulake.llm.words import (
    WordSpans,
    lower_ascii,
    mix64,
    hash_ngrams,
    split_at_white_space,
    text_bytes,
)
from edulake.operators.rows import with_costly_column

MAX_TRAINING_ROWS = 8_000

# Each feature kind is (n-gram size, minimum relative frequency in a text to count as present).
# A long text contains every shape somewhere, so shapes count only if they are frequent in it.
_WORD_KINDS = (1, 0.0), (2, 0.0)
_SHAPE_KINDS = (1, 0.05), (1, 0.2), (2, 0.05), (3, 0.05)
_KINDS = len(_WORD_KINDS) + len(_SHAPE_KINDS)
# Each feature kind is hashed into its own index range of this many bits.
_KIND_BITS = 18
_FEATURES = _KINDS << _KIND_BITS
_FOLDS = 3
_SMOOTHING = 4
_MAX_EPOCHS, _TOLERANCE = 30, 0.1

# Byte classes used in word shapes. The last class is a catch-all.
_BYTE_CLASSES = (
    bytes(range(ord("a"), ord("z") + 1)) + bytes(range(128, 256)),
    bytes(range(ord("A"), ord("Z") + 1)),
    b"0123456789",
    b".,;:'\"()-",
    b"!?",
    bytes(range(256)),
)
_CLASS_BIT = np.array(
    [
        1 << [byte in byte_class for byte_class in _BYTE_CLASSES].index(True)
        for byte in range(256)
    ],
    np.uint8,
)


@dataclass(frozen=True)
class QualityModel:
    """A linear model that predicts the log odds of good quality from a text's n-gram indicators."""

    weights: np.ndarray
    bias: float

    def score(self, docs: DataFrame) -> DataFrame:
        """Add or replace the ``score`` column with the probability that the full ``text`` is of good quality.

        A null or blank text is scored using only the bias. Rows are scored independently.
        """
        predict = partial(_predict_probabilities, self.weights, self.bias)
        return with_costly_column(
            docs, "score", make_batched_udf(predict, "double")("text")
        )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_training_rows: int = MAX_TRAINING_ROWS,
    penalty: float = 1.0,
) -> QualityModel:
    """Train a model on ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``label``; 1 is good quality).

    Features for a sample of at most ``max_training_rows`` documents are collected to the driver.
    One SVM is fitted per split of a three-fold cross-validation. The final model averages them and is
    calibrated on their out-of-fold margins. ``penalty`` is the hinge loss weight (the SVM's C parameter).
    If the labels have fewer than two classes, every text is scored with the smoothed positive rate.
    """
    features = make_batched_udf(_feature_lists, "array<int>")("text").alias("features")
    sample = training_sample(docs, labels, max_training_rows, _FOLDS).select(
        "doc_id", "label", "fold", features
    )
    sample = sample.toArrow()
    order = np.argsort(sample["doc_id"].to_numpy())
    is_positive = sample["label"].to_numpy()[order] == 1
    fold_ids = sample["fold"].to_numpy()[order]
    if is_positive.all() or not is_positive.any():
        return QualityModel(
            np.zeros(_FEATURES),
            float(np.log((is_positive.sum() + 1) / ((~is_positive).sum() + 1))),
        )

    rows = [sample["features"][row].values.to_numpy() for row in order.tolist()]
    weights = np.zeros(_FEATURES)
    bias = 0.0
    margins = np.zeros(len(rows))
    for held_out_fold in range(_FOLDS):
        train_indices = np.flatnonzero(fold_ids != held_out_fold)
        fold_weights, fold_bias = _fit_nbsvm(
            [rows[row] for row in train_indices], is_positive[train_indices], penalty
        )
        for row in np.flatnonzero(fold_ids == held_out_fold):
            margins[row] = (
                fold_weights[rows[row]] @ _indicator_values(rows[row]) + fold_bias
            )
        weights = weights + fold_weights / _FOLDS
        bias = bias + fold_bias / _FOLDS
    slope, intercept = _fit_sigmoid(margins, is_positive)
    return QualityModel(slope * weights, float(slope * bias + intercept))


def _predict_probabilities(
    weights: np.ndarray, bias: float, texts: pa.Array
) -> pa.Array:
    log_odds = np.full(len(texts), bias)
    for features in _extract_ngram_features(texts):
        log_odds += features.reduce(
            np.add, weights[features.values]
        ) * _unit_norm_scale(features.sizes)
    return pa.array(_sigmoid(log_odds))


def _extract_ngram_features(texts: pa.Array) -> list[Ragged]:
    """Return each text's distinct feature indices, as one ragged array per feature kind."""
    data = text_bytes(texts)
    words = split_at_white_space(data)
    word_hashes = words.hashes(lower_ascii(data.values))
    shapes = _word_shapes(data.values, words, word_hashes)
    kinds = [(word_hashes, *kind) for kind in _WORD_KINDS] + [
        (shapes, *kind) for kind in _SHAPE_KINDS
    ]
    features = []
    for kind, (tokens, ngram_size, min_frequency) in enumerate(kinds):
        ngrams = hash_ngrams(tokens, ngram_size)
        feature_indices = (ngrams.values >> (64 - _KIND_BITS)).astype(
            np.int32
        ) | kind << _KIND_BITS
        features.append(ngrams._replace(values=feature_indices).distinct(min_frequency))
    return features


def _word_shapes(data: np.ndarray, words: WordSpans, word_hashes: Ragged) -> Ragged:
    """Hash each word's first, middle and last byte classes, plus flags for long words and consecutive repeats."""
    starts = words.starts.values
    lengths = words.lengths
    is_run_start = run_starts(word_hashes.values)
    is_run_start[word_hashes.bounds[:-1][word_hashes.sizes > 0]] = True
    shapes = is_run_start.astype(np.uint64) << 1 | (lengths > 4)
    for positions in (starts, starts + lengths // 2, starts + lengths - 1):
        shapes = shapes << 8 | _CLASS_BIT[data[positions]]
    return word_hashes._replace(values=mix64(shapes))


def _feature_lists(texts: pa.Array) -> pa.Array:
    feature_groups = _extract_ngram_features(texts)
    order = np.argsort(
        np.concatenate([group.owners for group in feature_groups]), kind="stable"
    )
    features = np.concatenate([group.values for group in feature_groups])[order]
    return Ragged.of_sizes(
        features, sum(group.sizes for group in feature_groups)
    ).to_lists()


def _unit_norm_scale(counts: np.ndarray) -> np.ndarray:
    """Return the L2 normalisation factor, so that each feature kind has equal weight in short and long texts."""
    return 1 / np.sqrt(np.maximum(counts, 1))


def _indicator_values(features: np.ndarray) -> np.ndarray:
    counts = np.diff(
        features.searchsorted(np.arange(_KINDS + 1, dtype=np.int32) << _KIND_BITS)
    )
    return np.repeat(_unit_norm_scale(counts), counts)


def _fit_nbsvm(
    rows: list[np.ndarray], is_positive: np.ndarray, penalty: float
) -> tuple[np.ndarray, float]:
    """Fit an NBSVM and return its indicator weights, premultiplied by the log-count ratios, and its bias."""
    counts = np.zeros((2, _FEATURES))
    for features, label in zip(rows, is_positive):
        counts[int(label), features] += 1
    # Smooth both classes equally, so an uninformative n-gram has a log ratio of 0 regardless of class imbalance.
    frequencies = counts / np.maximum(np.bincount(is_positive, minlength=2), 1)[
        :, None
    ] + _SMOOTHING / max(len(rows), 1)
    log_ratios = np.log(frequencies[1] / frequencies[0])

    signs = np.where(is_positive, 1.0, -1.0)
    values = [
        (log_ratios[features] * _indicator_values(features)).astype(np.float32)
        for features in rows
    ]
    weights = np.zeros(_FEATURES)
    bias = 0.0
    duals = np.zeros(len(rows))
    rng = np.random.default_rng(0)
    for _ in range(_MAX_EPOCHS):
        max_gradient = 0.0
        for row in rng.permutation(len(rows)).tolist():
            gradient = signs[row] * (weights[rows[row]] @ values[row] + bias) - 1
            if (duals[row] == 0 and gradient >= 0) or (
                duals[row] == penalty and gradient <= 0
            ):
                continue
            dual = min(
                max(duals[row] - gradient / (values[row] @ values[row] + 1), 0.0),
                penalty,
            )
            step, duals[row] = (dual - duals[row]) * signs[row], dual
            weights[rows[row]] += step * values[row]
            bias = bias + step
            max_gradient = max(max_gradient, abs(gradient))
        if max_gradient < _TOLERANCE:
            break
    return weights * log_ratios, bias


def _fit_sigmoid(margins: np.ndarray, is_positive: np.ndarray) -> np.ndarray:
    """Return the Platt scaling slope and intercept, from a logistic fit to smoothed targets."""
    targets = np.where(
        is_positive,
        (is_positive.sum() + 1) / (is_positive.sum() + 2),
        1 / ((~is_positive).sum() + 2),
    )
    inputs = np.stack([margins, np.ones_like(margins)], axis=1)
    coefficients = np.zeros(2)
    for _ in range(50):
        probabilities = _sigmoid(inputs @ coefficients)
        hessian = (
            inputs.T * (probabilities * (1 - probabilities))
        ) @ inputs + 1e-6 * np.eye(2)
        coefficients += np.linalg.solve(hessian, inputs.T @ (targets - probabilities))
    return coefficients


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
