"""Train a toxicity classifier with positive-unlabelled (PU) learning.

No text is labelled non-toxic. Unlabelled text mixes both classes with a known class prior, so the
negative-class risk is the risk on unlabelled text minus the positive-class contribution. A flexible
model can overfit and drive that estimate below zero; when it does, the step performs gradient ascent
on it. See Kiryo et al., "Positive-Unlabeled Learning with Non-Negative Risk Estimator" (2017).
"""

from __future__ import annotations

import math
import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymart.llm.hashing import hash_strings, split_words
from tallymart.llm.linear import (
    FEATURES,
    SparseBinaryMatrix,
    LinearModel,
    SampleLimit,
    draw_sample,
    build_indicator_matrix,
    logistic,
)
from tallymart.llm.tasks import mark_run_starts

_STEM_LENGTHS = (4, 6)

_MIN_LOG_LIKELIHOOD_RATIO = 5.0
_STEPS = 500
_LEARNING_RATE = 0.1
_L1_PENALTY = 3e-5
_DROPOUT = 0.3


def fit_toxicity_classifier(
    docs: DataFrame,
    toxic_ids: DataFrame,
    unlabelled_ids: DataFrame,
    prior: float,
    limit: SampleLimit = SampleLimit(),
) -> LinearModel:
    """Fit a linear model that scores toxic text higher.

    Null and unmatched ids are skipped, repeated ids are deduplicated, and null text is treated as
    empty. If either set has no examples, the model predicts the prior for every text.

    Args:
        toxic_ids: The ``doc_id`` of each confirmed toxic document.
        unlabelled_ids: The ``doc_id`` values of an unfiltered sample, including any toxic documents.
        prior: The fraction of unlabelled documents that are toxic.
        limit: The size limit of the training sample, split evenly between the two sets.
    """
    if not 0 <= prior <= 1:
        raise ValueError("The prior is a share from 0 to 1")
    labels_df = toxic_ids.select("doc_id", F.lit(True).alias("label")).union(
        unlabelled_ids.select("doc_id", F.lit(False))
    )
    return train(*draw_sample(docs, labels_df, word_and_stem_features, limit), prior)


def word_and_stem_features(texts: pa.Array) -> SparseBinaryMatrix:
    """Build binary word and prefix features after lowercasing and trimming punctuation."""
    words = split_words(texts)
    normalized = pc.utf8_trim(
        pc.utf8_lower(words.vocabulary), string.punctuation
    ).dictionary_encode()
    row_word_keys = np.sort(
        words.owners << 32 | normalized.indices.to_numpy()[words.codes]
    )
    rows, codes = np.divmod(row_word_keys[mark_run_starts(row_word_keys)], 1 << 32)
    stems = [
        pc.utf8_slice_codeunits(normalized.dictionary, 0, length)
        for length in _STEM_LENGTHS
    ]
    feature_groups = [
        (rows, hash_strings(terms)[codes]) for terms in (normalized.dictionary, *stems)
    ]
    return build_indicator_matrix(len(texts), *feature_groups)


def train(
    matrix: SparseBinaryMatrix, is_positive: np.ndarray, prior: float
) -> LinearModel:
    """Minimize the non-negative PU risk with Adam. ``is_positive`` marks confirmed toxic examples.

    Weights are clipped at zero so that benign words cannot offset toxic ones. Feature dropout at
    each step keeps the model from requiring several toxic terms to flag a text.
    """
    weights = np.zeros(FEATURES, np.float32)
    prior = min(max(prior, 1e-6), 1 - 1e-6)
    log_odds = math.log(prior / (1 - prior))
    if is_positive.all() or not is_positive.any():
        return LinearModel(word_and_stem_features, weights, log_odds)

    is_significant = _mark_significant_features(matrix, is_positive)
    entry_mask = is_significant[matrix.features]
    rows = matrix.rows[entry_mask]
    columns = (np.cumsum(is_significant) - 1)[matrix.features[entry_mask]]

    rng = np.random.default_rng(0)
    params = np.append(np.zeros(is_significant.sum()), log_odds)
    first_moment = np.zeros_like(params)
    second_moment = np.zeros_like(params)
    for step in range(1, _STEPS + 1):
        keep_mask = rng.random(len(rows)) >= _DROPOUT
        inputs = SparseBinaryMatrix(matrix.height, rows[keep_mask], columns[keep_mask])
        row_grads = compute_risk_gradients(
            inputs.dot(params) + params[-1], is_positive, prior
        )
        gradient = np.append(
            inputs.column_sums(row_grads, len(params) - 1) + _L1_PENALTY,
            row_grads.sum(),
        )
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.99 * second_moment + 0.01 * gradient**2
        params -= (
            _LEARNING_RATE
            * first_moment
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-12)
        )
        np.maximum(params[:-1], 0, out=params[:-1])
    weights[is_significant] = params[:-1]
    return LinearModel(word_and_stem_features, weights, float(params[-1]))


def compute_risk_gradients(
    margins: np.ndarray, is_positive: np.ndarray, prior: float
) -> np.ndarray:
    """Return the gradient of the training objective with respect to each row's margin.

    The objective is the PU risk under the sigmoid loss. While the estimated negative-class risk is
    below zero, the objective is the negation of that estimate instead.
    """
    scores = logistic(margins)
    pos_weights = np.where(is_positive, prior / is_positive.sum(), 0.0)
    neg_weights = np.where(is_positive, -pos_weights, 1 / (~is_positive).sum())
    sample_weights = (
        neg_weights - pos_weights if neg_weights @ scores >= 0 else -neg_weights
    )
    return sample_weights * scores * (1 - scores)


def _mark_significant_features(
    matrix: SparseBinaryMatrix, is_positive: np.ndarray
) -> np.ndarray:
    """Return a mask of features overrepresented in toxic examples, by a likelihood-ratio test."""
    pos_rate = is_positive.mean()
    pos_counts = np.bincount(
        matrix.features[is_positive[matrix.rows]], minlength=FEATURES
    )
    total_counts = np.bincount(matrix.features, minlength=FEATURES)
    is_significant = pos_counts > pos_rate * total_counts
    positives = pos_counts[is_significant]
    totals = total_counts[is_significant]
    log_likelihood_ratio = sum(
        observed * np.log(np.maximum(observed, 1) / (totals * expected_rate))
        for observed, expected_rate in (
            (positives, pos_rate),
            (totals - positives, 1 - pos_rate),
        )
    )
    is_significant[is_significant.copy()] = (
        log_likelihood_ratio > _MIN_LOG_LIKELIHOOD_RATIO
    )
    return is_significant
