"""Test the models against brute-force fits and by their error on held-out titles."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallymart.jobs.extracts import STATUSES
from tallymart.jobs.extracts_sql import SCORES, STATS, TITLES
from tallymart.jobs.learning import (
    predict_score,
    predict_status,
    vote_prior_fit,
    vote_shape_clusters,
)
from tallymart.models import gamma
from tallymart.models.clusters import assign_clusters
from tallymart.models.predictors import predict_class, predict_number
from tallymart.models.prior import ConvergenceError, fit_prior
from tests.support import create_df, query_duckdb, rows

CLEANED_TITLES_SQL = f"""
    SELECT anime_id, if(score BETWEEN 1 AND 10, score, NULL), if(status IN {STATUSES}, status, NULL)
    FROM {TITLES} JOIN {STATS} USING (anime_id)
    WHERE watching + completed + on_hold + dropped + plan_to_watch > 0
      AND least(watching, completed, on_hold, dropped, plan_to_watch) >= 0"""


@pytest.fixture(params=["medium_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def load_vote_counts(data_dir):
    """Return the title IDs in order and a matrix with ten vote counts per title."""
    counts = {}
    sql = f"SELECT anime_id, score, votes FROM {SCORES} WHERE score BETWEEN 1 AND 10 AND votes > 0"
    for anime_id, score, votes in query_duckdb(data_dir, sql):
        counts.setdefault(anime_id, np.zeros(10))[score - 1] = votes
    return tuple(counts), np.array(list(counts.values()))


def create_histograms_df(spark, *counts):
    values = ", ".join(
        f"(array({', '.join(f'{n}L' for n in row)}), {sum(row)}L)" for row in counts
    )
    return spark.sql(f"SELECT * FROM VALUES {values} AS t(counts, total_count)")


def squared_distances(points, labels):
    centroids = {label: points[labels == label].mean(axis=0) for label in set(labels)}
    return ((points - np.array([centroids[label] for label in labels])) ** 2).sum(
        axis=1
    )


def digamma(x):
    y = x + 30
    series = 1 / (2 * y) + 1 / (12 * y**2) - 1 / (120 * y**4) + 1 / (252 * y**6)
    return np.log(y) - series - sum(1 / (x + step) for step in range(30))


def test_gamma_functions_match_known_values(spark):
    exprs = [
        function("x") for function in (gamma.log_gamma, gamma.digamma, gamma.trigamma)
    ]
    points_df = create_df(spark, "x double", 1e-6, 0.5, 1.0, 7.3, 1e9)
    x, log_gammas, digammas, trigammas = zip(*rows(points_df.selectExpr("x", *exprs)))
    assert log_gammas == pytest.approx(
        [math.lgamma(value) for value in x], rel=1e-13, abs=1e-13
    )
    assert digammas[1:3] == pytest.approx(
        np.array([-math.log(4), 0]) - np.euler_gamma, rel=1e-13
    )
    assert trigammas[1:3] == pytest.approx([math.pi**2 / 2, math.pi**2 / 6], rel=1e-13)


def test_fit_prior_raises_when_not_converged(spark):
    with pytest.raises(ConvergenceError):
        fit_prior(
            create_histograms_df(spark, (90, 10), (70, 30), (80, 20)), 2, max_steps=2
        )


def test_unobserved_label_has_zero_weight(spark):
    weights = fit_prior(create_histograms_df(spark, (9, 0, 1), (1, 0, 9), (5, 0, 5)), 3)
    assert (
        weights[1] == 0 and weights[0] == pytest.approx(weights[2]) and weights[0] > 0
    )


@pytest.mark.parametrize(
    "counts", [[(3, 0)], [(4, 4), (4, 4)], [(5, 0), (0, 5)], [(1, 0), (0, 1)]]
)
def test_weights_are_finite_when_likelihood_has_no_maximum(spark, counts):
    assert 0 < sum(fit_prior(create_histograms_df(spark, *counts), 2)) < math.inf


def test_identical_points_share_cluster_with_few_distinct_points(spark):
    points_df = spark.range(20).selectExpr(
        "id % 2 AS kind", "array(id % 2 * 1D, 0D) AS point"
    )
    clustered_df = assign_clusters(points_df, "point", 2, 8).select(
        "kind", "cluster_no", "squared_distance"
    )
    (_, cluster_a, distance_a), (_, cluster_b, distance_b) = rows(
        clustered_df.distinct()
    )
    assert cluster_a != cluster_b and distance_a == distance_b == 0


@pytest.mark.parametrize("copies", [1, 20])
def test_single_distinct_point_forms_one_cluster(spark, copies):
    points_df = spark.range(copies).selectExpr("array(0.5D, 0.5D) AS point")
    clustered_df = assign_clusters(points_df, "point", 2, 8).select(
        "cluster_no", "squared_distance"
    )
    assert rows(clustered_df) == [(0, 0.0)] * copies


def test_predict_score_beats_mean_baseline(spark, medium_dir):
    result = rows(predict_score(spark, medium_dir))
    labeled = np.array([row[1:] for row in result if row[1] is not None])
    score = labeled[:, 0]
    held_out = labeled[:, 1] == 1
    predicted = labeled[:, 2]
    assert 0.15 <= held_out.mean() <= 0.25 and held_out.sum() >= 100
    error = np.linalg.norm((predicted - score)[held_out])
    assert error <= 0.8 * np.linalg.norm(score[~held_out].mean() - score[held_out])


def test_predict_status_beats_majority_class_baseline(spark, medium_dir):
    labeled = [row[1:] for row in rows(predict_status(spark, medium_dir)) if row[1]]
    train_labels = [status for status, held_out, _ in labeled if not held_out]
    test_pairs = [
        (status, predicted) for status, held_out, predicted in labeled if held_out
    ]
    majority_class = max(STATUSES, key=train_labels.count)
    assert 0.15 <= len(test_pairs) / len(labeled) <= 0.25 and len(test_pairs) >= 100
    error_count = sum(status != predicted for status, predicted in test_pairs)
    assert error_count <= 0.6 * sum(
        status != majority_class for status, _ in test_pairs
    )


@pytest.mark.parametrize(
    ("predict", "target", "decoy", "choices"),
    [
        (predict_number, "x / 2", 0.0, (0.0, 50.0)),
        (predict_class, "if(x < 30, 'low', 'high')", "low", (["low", "high"],)),
    ],
)
def test_held_out_targets_do_not_leak_into_training(
    spark, predict, target, decoy, choices
):
    source_df = spark.range(200, numPartitions=1).selectExpr(
        "id", "id % 97 AS x", f"{target} AS y"
    )
    baseline_df = predict(source_df, "id", ["x"], "y", *choices)
    corrupted_df = baseline_df.select(
        "id",
        "x",
        F.when(baseline_df.held_out, decoy).otherwise(baseline_df.y).alias("y"),
    )
    result_df = predict(corrupted_df, "id", ["x"], "y", *choices)
    assert rows(baseline_df.drop("y")) == rows(result_df.drop("y"))


@pytest.mark.parametrize("size", [3, 20])
@pytest.mark.parametrize(
    ("feature", "label"), [("1D", "id % 2"), ("id", "0"), ("id", "1"), ("id", "NULL")]
)
def test_predictors_handle_constant_features_or_targets(spark, feature, label, size):
    source_df = spark.range(size).selectExpr(
        "id", f"{feature} AS x", f"double({label}) AS y", f"string({label}) AS kind"
    )
    regression_df = predict_number(source_df, "id", ["x"], "y", 0.0, 1.0).select(
        "prediction"
    )
    classification_df = predict_class(
        source_df, "id", ["x"], "kind", ["0", "1", "2"]
    ).select("prediction")
    assert all(0 <= value <= 1 for (value,) in rows(regression_df))
    assert set(rows(classification_df)) <= {("0",), ("1",)}
