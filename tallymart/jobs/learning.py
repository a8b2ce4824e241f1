"""Machine learning jobs fitted across all titles: score smoothing, clustering and prediction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymart.functions.quoting import literal
from tallymart.jobs.extracts import (
    ID,
    LIST_COUNTERS,
    SCORE_LABELS,
    STATS,
    STATUSES,
    TITLES,
    read_latest_rows_with_id,
    build_vote_histograms,
)
from tallymart.models.clusters import assign_clusters
from tallymart.models.predictors import predict_class, predict_number
from tallymart.models.prior import fit_prior
from tallymart.operators.histograms import COUNTS, TOTAL, weighted_label_sum_sql
from tallymart.workspace import materialize

_LIST_SUM = "(" + " + ".join(f"CAST({name} AS DOUBLE)" for name in LIST_COUNTERS) + ")"

# The log-scaled size of each viewer list, and its share of the title's viewers.
AUDIENCE_FEATURES = {
    **{f"log_{name}": f"log1p({name})" for name in LIST_COUNTERS},
    **{f"share_{name}": f"{name} / {_LIST_SUM}" for name in LIST_COUNTERS},
}


def vote_prior_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth the mean scores of titles with few votes using a prior fitted to all histograms.

    The prior acts as ``prior_weight`` additional votes with a mean of ``prior_mean``.
    """
    histograms = materialize(build_vote_histograms(spark, data_dir))
    pseudocounts = fit_prior(histograms, len(SCORE_LABELS))
    prior_weight = literal(sum(pseudocounts))
    prior_score_sum = literal(
        sum(score * count for score, count in zip(SCORE_LABELS, pseudocounts))
    )
    return histograms.selectExpr(
        *ID,
        f"{TOTAL} AS vote_count",
        f"{prior_weight} AS prior_weight",
        f"try_divide({prior_score_sum}, {prior_weight}) AS prior_mean",
        f"({weighted_label_sum_sql(SCORE_LABELS)} + {prior_score_sum}) / ({TOTAL} + {prior_weight}) AS smoothed_score",
    )


def vote_shape_clusters(
    spark: SparkSession, data_dir: str, clusters: int = 8
) -> DataFrame:
    """Cluster titles by their normalized vote distribution, independent of vote count."""
    shares = ", ".join(f"{COUNTS}[{i}] / {TOTAL}" for i in range(len(SCORE_LABELS)))
    distributions = build_vote_histograms(spark, data_dir).selectExpr(
        *ID, f"{TOTAL} AS vote_count", f"array({shares}) AS shape"
    )
    clustered = assign_clusters(distributions, "shape", len(SCORE_LABELS), clusters)
    return clustered.select(*ID, "vote_count", "cluster_no", "squared_distance")


def predict_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each title's overall score from its five list counters.

    About a fifth of the known scores are held out of training, so the error can be measured.
    """
    titles = _build_audience_features(spark, data_dir, "score").withColumn(
        "known_score", F.expr("if(score BETWEEN 1 AND 10, score, NULL)")
    )
    predictions = predict_number(
        titles, *ID, list(AUDIENCE_FEATURES), "known_score", 1.0, 10.0
    )
    return predictions.selectExpr(
        *ID, "known_score", "held_out", "prediction AS predicted_score"
    )


def predict_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict airing status from the five list counters, to impute missing or misspelled values.

    About a fifth of the known statuses are held out of training, so the error can be measured.
    """
    titles = _build_audience_features(spark, data_dir, "status").withColumn(
        "known_status", F.when(F.col("status").isin(*STATUSES), F.col("status"))
    )
    predictions = predict_class(
        titles, *ID, list(AUDIENCE_FEATURES), "known_status", STATUSES
    )
    return predictions.selectExpr(
        *ID, "known_status", "held_out", "prediction AS predicted_status"
    )


def _build_audience_features(
    spark: SparkSession, data_dir: str, target: str
) -> DataFrame:
    """Return the features and the ``target`` of every title with valid list counters."""
    is_valid = " AND ".join(
        [*(f"{name} >= 0" for name in LIST_COUNTERS), f"{_LIST_SUM} > 0"]
    )
    valid_stats = read_latest_rows_with_id(
        spark, data_dir, STATS, LIST_COUNTERS
    ).filter(is_valid)
    return (
        read_latest_rows_with_id(spark, data_dir, TITLES, [target])
        .join(valid_stats, list(ID))
        .withColumns(
            {name: F.expr(feature) for name, feature in AUDIENCE_FEATURES.items()}
        )
    )
