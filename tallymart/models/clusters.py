"""Cluster rows by a low-dimensional feature vector with k-means."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymart.functions.quoting import quote
from tallymart.workspace import materialize


def assign_clusters(
    df: DataFrame,
    features_col: str,
    num_dims: int,
    num_clusters: int,
    max_iter: int = 20,
    seed: int = 1,
) -> DataFrame:
    """Add ``cluster_no`` and the ``squared_distance`` from the ``features_col`` array to its centroid.

    Centroids are recomputed from the final assignments, since the model's centres match them only
    at full convergence. There is one row per cluster, so the centroids are broadcast.
    """
    points_df = materialize(df).withColumn(
        "_features", array_to_vector(quote(features_col))
    )
    min_point, max_point = points_df.agg(
        F.min(quote(features_col)), F.max(quote(features_col))
    ).first()
    if min_point == max_point:
        # Spark's k-means needs at least two distinct points.
        assigned_df = points_df.withColumn("cluster_no", F.lit(0))
    else:
        k_means = KMeans(
            featuresCol="_features", k=num_clusters, maxIter=max_iter, seed=seed
        )
        assigned_df = (
            k_means.fit(points_df).setPredictionCol("cluster_no").transform(points_df)
        )

    coords = [f"{quote(features_col)}[{dim}]" for dim in range(num_dims)]
    centroids_df = assigned_df.groupBy("cluster_no").agg(
        F.expr(f"array({', '.join(f'avg({coord})' for coord in coords)}) AS _centre")
    )
    distance_expr = " + ".join(
        f"pow({coord} - _centre[{dim}], 2)" for dim, coord in enumerate(coords)
    )
    return (
        assigned_df.join(F.broadcast(centroids_df), "cluster_no")
        .withColumn("squared_distance", F.expr(distance_expr))
        .drop("_features", "_centre")
    )
