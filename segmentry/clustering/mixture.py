"""Gaussian mixture model with diagonal covariance, fitted by expectation maximisation (EM)."""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from segmentry.clustering.convergence import NOT_STARTED, GainRule, FitOutcome
from segmentry.clustering.kmeans import StopRule, fit, compute_totals
from segmentry.clustering.training import TrainingSet
from segmentry.functions.kernels import posteriors, to_matrix, to_vectors

# Added to every variance. Many users have identical vectors, so a component could otherwise collapse to zero variance.
VARIANCE_FLOOR = 1e-6
WARM_UP_STOP = StopRule(max_passes=5)
MIXTURE_STOP = GainRule(min_gain=1e-3)


@dataclass(frozen=True, eq=False)
class GaussianMixture:
    """Mixture parameters, one entry or row per component. ``variances`` holds the covariance matrix diagonals."""

    weights: np.ndarray
    means: np.ndarray
    variances: np.ndarray
    outcome: FitOutcome = NOT_STARTED

    def transform(self, points: DataFrame) -> DataFrame:
        """Add a ``probabilities`` array with each point's posterior probability for every component."""
        weights = self.weights
        means = self.means
        variances = self.variances

        @arrow_udf("array<double>")
        def probabilities(vectors: pa.Array) -> pa.Array:
            return to_vectors(
                posteriors(
                    to_matrix(vectors, means.shape[1]), weights, means, variances
                )[0].T
            )

        return points.withColumn("probabilities", probabilities("features"))


def fit_mixture(
    training: TrainingSet, start: ArrayLike, stop: GainRule = MIXTURE_STOP
) -> GaussianMixture:
    """Fit one component per initial centroid. An iteration's gain is the increase in mean log-likelihood.

    The components are initialised with a few k-means iterations.
    """
    centroids = fit(training, start, WARM_UP_STOP).centroids
    totals = compute_totals(training, centroids)
    cluster_variances = totals.costs / np.maximum(totals.weights, 1) / training.width
    variances = np.outer(cluster_variances + VARIANCE_FLOOR, np.ones(training.width))
    mixture = GaussianMixture(
        np.full(len(centroids), 1 / len(centroids)), centroids, variances
    )
    prev_log_likelihood = -math.inf
    outcome = FitOutcome(0, converged=not totals.weights.any())
    while not stop.ends(outcome):
        mixture, log_likelihood = run_em_step(training, mixture)
        outcome = FitOutcome(
            outcome.passes + 1, log_likelihood - prev_log_likelihood <= stop.min_gain
        )
        prev_log_likelihood = log_likelihood
    return replace(mixture, outcome=outcome.reported("the Gaussian mixture"))


def run_em_step(
    training: TrainingSet, mixture: GaussianMixture
) -> tuple[GaussianMixture, float]:
    """Run an EM step in one scan. Return the updated mixture and the mean log-likelihood of the input mixture."""
    priors = mixture.weights
    means = mixture.means
    variances = mixture.variances
    k, width = means.shape

    def compute_sufficient_stats(
        slot: int, vectors: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        responsibilities, log_likelihoods = posteriors(
            vectors, priors, means, variances
        )
        rows = []
        for resp, mean in zip(responsibilities * weights, means):
            offsets = vectors - mean
            rows.append(
                [
                    resp.sum(),
                    resp @ log_likelihoods,
                    *(resp @ offsets),
                    *(resp @ np.square(offsets)),
                ]
            )
        return np.array(rows)

    stats = training.sum(compute_sufficient_stats, (k, 2 + 2 * width))
    sizes, log_likelihoods, offsets, squared_offsets = np.split(
        stats, [1, 2, 2 + width], axis=1
    )
    divisors = np.where(sizes > 0, sizes, 1.0)
    mean_shifts = offsets / divisors
    new_variances = np.maximum(squared_offsets / divisors - np.square(mean_shifts), 0.0)
    new_mixture = GaussianMixture(
        sizes.ravel() / sizes.sum(), means + mean_shifts, new_variances + VARIANCE_FLOOR
    )
    return new_mixture, float(log_likelihoods.sum() / sizes.sum())
