"""K-medians clustering with Manhattan distance and exact coordinate-wise medians, which are robust to outliers."""

from __future__ import annotations

import numpy as np
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, posexplode

from segmentry.bounded import nested_literal
from segmentry.clustering.kmeans import (
    DEFAULT_STOP,
    SINGLE_MODEL_KEY,
    Model,
    validate_initial_centroids,
)
from segmentry.clustering.labelling import assign_candidate_models, models_literal
from segmentry.clustering.training import TrainingSet
from segmentry.functions.vectors import Metric, coordinates_sql

# Doubles span about 2,100 octaves (powers of two) on either side of an estimate, which bounds the number of bins.
BINS_PER_OCTAVE = 256


def fit_kmedians(
    training: TrainingSet, start: ArrayLike, max_passes: int = DEFAULT_STOP.max_passes
) -> Model:
    """Update each centre to its cluster's lower median until none changes. Empty clusters keep their centres."""
    model = Model(validate_initial_centroids(start, training.width))
    while not model.converged and model.passes < max_passes:
        medians = lower_medians(training, model.centroids)
        model = Model(
            medians, model.passes + 1, np.array_equal(medians, model.centroids)
        )
    return model


def assign_to_medians(points: DataFrame, centres: np.ndarray) -> DataFrame:
    """Add each point's nearest ``cluster`` and its Manhattan ``distance``."""
    k, width = centres.shape
    candidate_models = models_literal([[(0, centres)]])[0]
    labelled_df = assign_candidate_models(
        points,
        coordinates_sql("features", width),
        candidate_models,
        k,
        Metric.MANHATTAN,
    )
    return labelled_df.select(*points.columns, "cluster", "distance")


def lower_medians(training: TrainingSet, centres: np.ndarray) -> np.ndarray:
    """Compute the exact lower median per cluster and dimension, without sorting or collecting a cluster's points.

    Each scan builds a log-scale histogram around the current estimate. If the median bin holds only one distinct
    value, that is the median. Otherwise the bin's minimum becomes the next estimate, hundreds of times closer. The
    centres are the initial estimates, so iterations near convergence need only one scan.
    """
    labelled_df = training.labelled({SINGLE_MODEL_KEY: centres}, Metric.MANHATTAN)
    values_df = labelled_df.select(
        "cluster", "weight", posexplode(array(*training.values)).alias("dim", "value")
    )
    estimates = centres.copy()
    while True:
        median_bins = _find_median_bins(values_df, estimates)
        for median_bin in median_bins:
            estimates[median_bin.cluster, median_bin.dim] = median_bin.low
        if all(median_bin.low == median_bin.high for median_bin in median_bins):
            return estimates


def _find_median_bins(values_df: DataFrame, estimates: np.ndarray) -> list[Row]:
    offset = (
        col("value")
        - nested_literal(estimates.tolist(), "array<array<double>>")[col("cluster")][
            col("dim")
        ]
    )
    bins_df = (
        values_df.withColumn("offset", offset)
        .groupBy(
            "cluster",
            "dim",
            expr("offset > 0"),
            expr(f"floor(log2(abs(offset)) * {BINS_PER_OCTAVE})"),
        )
        .agg(
            F.sum("weight").alias("weight"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
        )
    )
    window = Window.partitionBy("cluster", "dim")
    excess_weight = (
        F.sum("weight").over(window.orderBy("low")) - F.sum("weight").over(window) / 2
    )
    return (
        bins_df.withColumn("beyond_half", excess_weight)
        .filter("beyond_half >= 0 AND beyond_half < weight")
        .collect()
    )
