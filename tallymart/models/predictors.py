"""Predict a column from a few numeric features, holding out some labelled rows for evaluation.

Both functions add ``held_out`` and ``prediction``. Rows with a null target are scored but excluded
from both the training and holdout sets. The split depends only on a hash of the key, so it is
deterministic across runs and stable as the table grows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymart.functions.quoting import literal, quote
from tallymart.workspace import materialize

HOLDOUT_FRACTION = 0.2

_L2_PENALTY = 1e-3
_MAX_ITERATIONS = 30
_FEATURES, _LABEL = "_features", "_label"


def predict_number(
    frame: DataFrame,
    key: str,
    features: Sequence[str],
    target: str,
    lowest: float,
    highest: float,
) -> DataFrame:
    """Predict ``target`` with single-pass ridge regression, clipped to ``[lowest, highest]``.

    If there is no training data, the prediction is the midpoint of the bounds.
    """
    features_df, train_df = _prepare_model_inputs(
        frame, key, features, f"CAST({quote(target)} AS DOUBLE)"
    )
    min_label, max_label = train_df.selectExpr(
        f"min({_LABEL})", f"max({_LABEL})"
    ).first()
    if min_label == max_label:
        constant = (lowest + highest) / 2 if min_label is None else min_label
        predictions_df = features_df.withColumn("prediction", F.lit(constant))
    else:
        ridge = LinearRegression(
            featuresCol=_FEATURES,
            labelCol=_LABEL,
            regParam=_L2_PENALTY,
            solver="normal",
        )
        predictions_df = ridge.fit(train_df).transform(features_df)
    clipped = F.expr(
        f"least(greatest(prediction, {literal(lowest)}), {literal(highest)})"
    )
    return predictions_df.withColumn("prediction", clipped).drop(_FEATURES, _LABEL)


def predict_class(
    frame: DataFrame,
    key: str,
    features: Sequence[str],
    target: str,
    classes: Sequence[str],
) -> DataFrame:
    """Predict ``target`` as one of ``classes`` with multinomial logistic regression.

    If there is no training data, the prediction is the first class.
    """
    classes_expr = f"array({', '.join(map(literal, classes))})"
    label_expr = f"CAST(nullif(array_position({classes_expr}, {quote(target)}), 0) - 1 AS DOUBLE)"
    features_df, train_df = _prepare_model_inputs(frame, key, features, label_expr)
    if train_df.isEmpty():
        predictions_df = features_df.withColumn("prediction", F.lit(0))
    else:
        classifier = LogisticRegression(
            featuresCol=_FEATURES,
            labelCol=_LABEL,
            family="multinomial",
            regParam=_L2_PENALTY,
            maxIter=_MAX_ITERATIONS,
            tol=1e-4,
        )
        model = classifier.fit(train_df).setRawPredictionCol("").setProbabilityCol("")
        predictions_df = model.transform(features_df)
    class_name = F.expr(f"get({classes_expr}, CAST(prediction AS INT))")
    return predictions_df.withColumn("prediction", class_name).drop(_FEATURES, _LABEL)


def _prepare_model_inputs(
    frame: DataFrame, key: str, features: Sequence[str], label_expr: str
) -> tuple[DataFrame, DataFrame]:
    """Return all rows with labels and feature vectors added, and the training subset."""
    normalized_hash = f"shiftrightunsigned(xxhash64({quote(key)}), 11) / {1 << 53}"
    holdout_expr = (
        f"{label_expr} IS NOT NULL AND {normalized_hash} < {HOLDOUT_FRACTION}"
    )
    split_df = materialize(
        frame.withColumns(
            {_LABEL: F.expr(label_expr), "held_out": F.expr(holdout_expr)}
        )
    )
    features_df = VectorAssembler(
        inputCols=list(features), outputCol=_FEATURES
    ).transform(split_df)
    return features_df, features_df.filter(f"{_LABEL} IS NOT NULL AND NOT held_out")
