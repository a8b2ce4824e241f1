"""Train a text quality classifier: a support vector machine on naive Bayes features (NBSVM).

Each n-gram indicator is scaled by its log-count ratio between good and bad text, and a linear
model with hinge loss is fitted to the scaled rows by dual coordinate descent. See Wang and
Manning, "Baselines and Bigrams" (2012), and Hsieh et al., "A Dual Coordinate Descent Method for
Large-Scale Linear SVM" (2008).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymart.llm.hashing import combine_hashes, hash_strings, split_words
from tallymart.llm.linear import (
    FEATURES,
    SparseBinaryMatrix,
    LinearModel,
    SampleLimit,
    draw_sample,
    build_indicator_matrix,
    compute_row_norms,
)

# A word's shape has one character for each run of lowercase letters, uppercase letters or digits.
_WORD_SHAPE_PATTERNS = ((r"[\p{Ll}\p{Lo}]+", "a"), (r"\p{Lu}+", "A"), (r"\p{N}+", "0"))

_MAX_EPOCHS = 50
_TOLERANCE = 0.05

# A text on the SVM margin scores about 0.05 or 0.95.
_SCORE_SLOPE = 3.0


def fit_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    cost: float = 1.0,
    sample_limit: SampleLimit = SampleLimit(),
) -> LinearModel:
    """Fit a model that gives higher scores to text resembling the documents labelled 1.

    Labels that are null or match no document are skipped. Duplicate labels count once, conflicting
    labels both count, and null text is treated as empty. With no labels, every text scores 0.5.

    Args:
        labels: ``doc_id`` and ``label``, 1 for good and 0 for bad.
        cost: The SVM ``C`` parameter, which weights the hinge loss against the L2 penalty.
        sample_limit: The size limit of the training sample, split evenly between the classes.
    """
    boolean_labels = labels.select("doc_id", F.col("label").cast("boolean"))
    return train(*draw_sample(docs, boolean_labels, ngram_features, sample_limit), cost)


def ngram_features(texts: pa.Array) -> SparseBinaryMatrix:
    """Build hashed indicators for word unigrams and bigrams, and word-shape n-grams up to trigrams.

    A word that repeats the previous word gets a distinct shape hash.
    """
    words = split_words(texts)
    row_indices = words.owners
    shapes = words.vocabulary
    for pattern, replacement in _WORD_SHAPE_PATTERNS:
        shapes = pc.replace_substring_regex(shapes, pattern, replacement)
    is_repeat = np.zeros(len(row_indices), np.uint64)
    is_repeat[1:] = (words.codes[1:] == words.codes[:-1]) & (
        row_indices[1:] == row_indices[:-1]
    )

    feature_groups = []
    for tokens, max_n in (
        (hash_strings(words.vocabulary)[words.codes], 2),
        (hash_strings(shapes)[words.codes] + is_repeat, 3),
    ):
        ngrams = tokens
        feature_groups.append((row_indices, ngrams))
        for offset in range(1, max_n):
            ngrams = combine_hashes(ngrams[:-1], tokens[offset:])
            in_same_text = row_indices[offset:] == row_indices[:-offset]
            feature_groups.append(
                (row_indices[offset:][in_same_text], ngrams[in_same_text])
            )
    return build_indicator_matrix(len(texts), *feature_groups)


def train(
    matrix: SparseBinaryMatrix, is_positive: np.ndarray, cost: float
) -> LinearModel:
    """Fit the model to rows scaled by the log-count ratios and then L2-normalized."""
    ratios = log_count_ratios(matrix, is_positive)
    norms = compute_row_norms(matrix, ratios**2).astype(np.float32)
    values = ratios[matrix.features] / norms[matrix.rows]
    weights, bias = fit_linear_svm(
        matrix, values, np.where(is_positive, 1.0, -1.0), cost
    )
    scaled_weights = (_SCORE_SLOPE * weights * ratios).astype(np.float32)
    return LinearModel(ngram_features, scaled_weights, _SCORE_SLOPE * bias, ratios**2)


def log_count_ratios(matrix: SparseBinaryMatrix, is_positive: np.ndarray) -> np.ndarray:
    """Return the smoothed positive-to-negative log-count ratio of each observed feature."""
    positive_mask = is_positive[matrix.rows]
    features_by_class = matrix.features[positive_mask], matrix.features[~positive_mask]
    counts = [
        np.bincount(features, minlength=FEATURES) for features in features_by_class
    ]
    observed = np.flatnonzero(counts[0] + counts[1])
    pos_counts, neg_counts = (count[observed] + 1.0 for count in counts)
    ratios = np.zeros(FEATURES, np.float32)
    ratios[observed] = np.log(pos_counts / pos_counts.sum()) - np.log(
        neg_counts / neg_counts.sum()
    )
    return ratios


def fit_linear_svm(
    matrix: SparseBinaryMatrix, values: np.ndarray, signs: np.ndarray, cost: float
) -> tuple[np.ndarray, float]:
    """Return the weights and bias minimizing half their squared norm plus ``cost`` times the loss.

    Each step solves the dual exactly for one row's multiplier. ``values`` replace the matrix's
    nonzero entries, and the bias is the weight of a constant feature.
    """
    row_offsets = np.searchsorted(matrix.rows, np.arange(1, matrix.height))
    rows = list(
        zip(np.split(matrix.features, row_offsets), np.split(values, row_offsets))
    )
    hessian_diag = [float(row @ row) + 1 for _, row in rows]
    weights = np.zeros(FEATURES)
    bias = 0.0
    alphas = np.zeros(matrix.height)

    rng = np.random.default_rng(0)
    for _ in range(_MAX_EPOCHS):
        max_gradient = 0.0
        for i in rng.permutation(matrix.height):
            (features, row), sign, old_alpha = rows[i], signs[i], alphas[i]
            gradient = sign * (weights[features] @ row + bias) - 1
            new_alpha = min(max(old_alpha - gradient / hessian_diag[i], 0.0), cost)
            if new_alpha != old_alpha:
                alphas[i] = new_alpha
                weights[features] += (new_alpha - old_alpha) * sign * row
                bias += (new_alpha - old_alpha) * sign
                max_gradient = max(max_gradient, abs(gradient))
        if max_gradient < _TOLERANCE:
            break
    return weights, float(bias)
