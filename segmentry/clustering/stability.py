"""Segment stability assessment using the cluster-wise bootstrap of Hennig (2007)."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, lit, sequence, when

from segmentry.bounded import create_small_df
from segmentry.clustering.kmeans import DEFAULT_STOP, StopRule, fit_all
from segmentry.clustering.seeding import draw_vectors, rows_to_centroids
from segmentry.clustering.training import ModelKey, TrainingSet
from segmentry.functions.chance import DEFAULT_SEED, bootstrap_count, uniform
from segmentry.functions.vectors import nearest
from segmentry.operators.columns import with_columns_evaluated_once

# Conventional Jaccard thresholds for classifying a segment as recovered or dissolved.
RECOVERY_THRESHOLD = 0.75
DISSOLUTION_THRESHOLD = 0.5

BASELINE_MODEL_KEY = ModelKey(0, 0)
SCHEMA = (
    "cluster int, n bigint, centroid array<double>, n_resamples int, "
    "mean_jaccard double, min_jaccard double, recovered_share double, dissolved_share double"
)


def bootstrap_stability(
    points: DataFrame,
    width: int,
    id_column: str,
    k: int,
    resamples: int = 20,
    seed: int = DEFAULT_SEED,
    stop_rule: StopRule = DEFAULT_STOP,
) -> DataFrame:
    """Fit a baseline on all points, refit independently initialised resamples, and report each segment's stability.

    A segment's score in a resample is its highest Jaccard similarity to any refitted cluster, computed over the
    resampled points. ``n_resamples`` counts the resamples that contain any of the segment's points. Resamples
    are represented as per-point weights, so all fits share one training set and the same scans.
    """
    resampled_df = _resample(points, id_column, resamples, seed)
    groups = range(resamples + 1)
    with TrainingSet(
        resampled_df,
        width,
        group_column="resample",
        groups=groups,
        weight_column="times",
    ) as training:
        initial_centroids = {
            key: rows_to_centroids(rows)
            for key, rows in draw_vectors(training, k, seed).items()
        }
        refits = {
            key: model.centroids
            for key, model in fit_all(training, initial_centroids, stop_rule).items()
        }
        baseline = refits.pop(BASELINE_MODEL_KEY)
        sizes = training.totals({BASELINE_MODEL_KEY: baseline})[
            BASELINE_MODEL_KEY
        ].sizes
        overlaps = _count_cluster_overlaps(training, baseline, refits)

    segment_sizes = overlaps.sum(axis=2, keepdims=True)
    cluster_sizes = overlaps.sum(axis=1, keepdims=True)
    jaccard = (overlaps / np.maximum(segment_sizes + cluster_sizes - overlaps, 1)).max(
        axis=2
    )
    is_present = segment_sizes[:, :, 0] > 0
    rows = [
        (
            segment,
            sizes[segment],
            baseline[segment].tolist(),
            *_summary(jaccard[is_present[:, segment], segment]),
        )
        for segment in range(k)
    ]
    return create_small_df(points.sparkSession, rows, SCHEMA)


def _resample(
    points: DataFrame, id_column: str, resamples: int, seed: int
) -> DataFrame:
    """Return the points of each ``resample``, with their multiplicity in ``times``. Resample 0 is the original data."""
    replicated_df = points.withColumn(
        "resample", explode(sequence(lit(0), lit(resamples)))
    )
    with_uniform_df = replicated_df.withColumn(
        "chance", uniform(seed, "resample", id_column)
    )
    multiplicity = when(col("resample") == BASELINE_MODEL_KEY.group, 1).otherwise(
        bootstrap_count("chance")
    )
    return with_columns_evaluated_once(with_uniform_df, {"times": multiplicity}).filter(
        "times > 0"
    )


def _count_cluster_overlaps(
    training: TrainingSet, baseline: np.ndarray, refits: Mapping[ModelKey, np.ndarray]
) -> np.ndarray:
    """Build a contingency table of baseline segments against refitted clusters for each resample."""
    labelled_df = training.labelled(refits).withColumn(
        "features", array(*training.values)
    )
    counts_df = labelled_df.groupBy(
        "model", nearest(baseline)["cluster"], "cluster"
    ).sum("weight")
    overlaps = np.zeros((len(refits), len(baseline), len(baseline)))
    for refit, segment, cluster, n in counts_df.collect():
        overlaps[refit, segment, cluster] = n
    return overlaps


def _summary(scores: np.ndarray) -> tuple:
    if not len(scores):
        return 0, None, None, None, None
    return (
        len(scores),
        scores.mean(),
        scores.min(),
        (scores >= RECOVERY_THRESHOLD).mean(),
        (scores <= DISSOLUTION_THRESHOLD).mean(),
    )
