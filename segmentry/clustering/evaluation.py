"""Cluster quality metrics."""

from __future__ import annotations

import math
from collections.abc import Mapping

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    greatest,
    inline,
    lit,
    struct,
    try_divide,
)

from segmentry.bounded import nested_literal, create_small_df
from segmentry.clustering.kmeans import compute_point_totals_by_k
from segmentry.clustering.labelling import assign_each_k
from segmentry.clustering.training import ClusterTotals
from segmentry.functions.vectors import distance, distances_to, nearest


def total_sum_of_squares(totals: ClusterTotals, centroids: np.ndarray) -> float:
    """Return the sum of squared distances to the global mean, using the cluster totals from any iteration."""
    global_mean = totals.sums.sum(axis=0) / (totals.weights.sum() or 1.0)
    between_ss = totals.weights @ np.square(totals.means - global_mean).sum(axis=1)
    return float(within_cluster_sum_of_squares(totals, centroids).sum() + between_ss)


def within_cluster_sum_of_squares(
    totals: ClusterTotals, centroids: np.ndarray
) -> np.ndarray:
    """Return each cluster's sum of squared distances to its mean rather than to its centroid."""
    return np.maximum(
        totals.costs - totals.weights * np.square(totals.means - centroids).sum(axis=1),
        0.0,
    )


def calinski_harabasz_score(totals: ClusterTotals, centroids: np.ndarray) -> float:
    """Return the Calinski-Harabasz score, the ratio of between- to within-cluster dispersion. Higher is better."""
    k = len(centroids)
    n = float(totals.weights.sum())
    within_ss = totals.cost
    if within_ss == 0:
        return math.inf
    return (
        (total_sum_of_squares(totals, centroids) - within_ss)
        / (k - 1)
        * (n - k)
        / within_ss
    )


def silhouette_scores(points: DataFrame, models: Mapping[int, np.ndarray]) -> DataFrame:
    """Return the size ``n`` and mean ``silhouette`` of each non-empty ``cluster``, for models keyed by ``k``.

    Uses squared Euclidean distance. A point's mean squared distance to a cluster's points equals its squared
    distance to their mean plus their variance, so the score is exact without computing pairwise distances.
    """
    totals_by_k = compute_point_totals_by_k(points, models)
    variances = _distance_moments(points, models, totals_by_k, power=2)
    model_structs = []
    for k, totals in totals_by_k.items():
        model_structs.append(
            struct(
                lit(k).alias("k"),
                nearest(models[k])["cluster"].alias("cluster"),
                distances_to(totals.means).alias("to_means"),
                nested_literal(
                    [variances.get((k, cluster)) for cluster in range(k)],
                    "array<double>",
                ).alias("variances"),
                nested_literal(totals.sizes, "array<bigint>").alias("sizes"),
            )
        )
    inter_cluster_exprs = [
        f"if(cluster = {other}, NULL, pow(get(to_means, {other}), 2D) + get(variances, {other}))"
        for other in range(max(models))
    ]
    distances_df = points.select(inline(array(*model_structs))).selectExpr(
        "k",
        "cluster",
        "sizes[cluster] AS n",
        "try_divide((pow(to_means[cluster], 2D) + variances[cluster]) * n, n - 1) AS own",
        f"least(NULL, {', '.join(inter_cluster_exprs)}) AS other",
    )
    score = coalesce(
        try_divide(col("other") - col("own"), greatest("own", "other")), lit(0.0)
    )
    return distances_df.groupBy("k", "cluster", "n").agg(avg(score).alias("silhouette"))


def separation(points: DataFrame, models: Mapping[int, np.ndarray]) -> DataFrame:
    """Return each non-empty cluster's ``scatter``, its most similar cluster (``rival``) and their ``overlap``.

    Scatter is the mean distance of a cluster's points to their mean. Overlap is the sum of two scatters divided by
    the distance between the means; averaging each cluster's maximum overlap gives the Davies-Bouldin index.
    """
    totals_by_k = compute_point_totals_by_k(points, models)
    scatters = _distance_moments(points, models, totals_by_k, power=1)

    rows = []
    for (k, cluster), scatter in sorted(scatters.items()):
        overlaps = {
            other: (scatter + scatters[k, other])
            / np.linalg.norm(
                totals_by_k[k].means[cluster] - totals_by_k[k].means[other]
            )
            for other in range(k)
            if other != cluster and (k, other) in scatters
        }
        most_similar = max(overlaps, key=overlaps.get, default=None)
        rows.append(
            (
                k,
                cluster,
                totals_by_k[k].sizes[cluster],
                scatter,
                most_similar,
                overlaps.get(most_similar),
            )
        )
    schema = "k int, cluster int, n bigint, scatter double, rival int, overlap double"
    return create_small_df(points.sparkSession, rows, schema)


def _distance_moments(
    points: DataFrame,
    models: Mapping[int, np.ndarray],
    totals_by_k: Mapping[int, ClusterTotals],
    power: int,
) -> dict[tuple[int, int], float]:
    """Return the mean of ``distance ** power`` for each k and non-empty cluster.

    Distances are measured from the cluster mean to avoid losing precision when the centroid is far away.
    """
    means = [
        totals_by_k[k].means.tolist() if k in models else []
        for k in range(max(models) + 1)
    ]
    cluster_mean = nested_literal(means, "array<array<array<double>>>")[col("k")][
        col("cluster")
    ]
    by_cluster = (
        assign_each_k(points, models)
        .withColumn("mean", cluster_mean)
        .groupBy("k", "cluster")
    )
    distance_to_mean = distance("features", "mean", len(means[-1][0]))
    return {
        (k, cluster): value
        for k, cluster, value in by_cluster.agg(avg(distance_to_mean**power)).collect()
    }
