"""K-means. Each iteration runs one aggregation over the training set and collects only centroids to the driver."""

from __future__ import annotations

import math
from collections.abc import Hashable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame

from segmentry.clustering.labelling import assign_clusters, assign_each_k
from segmentry.clustering.training import ModelKey, ClusterTotals, TrainingSet
from segmentry.functions.vectors import coordinates_sql

SINGLE_MODEL_KEY = ModelKey()
# Relative tolerance for means of the same points, which can differ because partial sums are merged in any order.
SUMMATION_TOLERANCE = 1e-14


@dataclass(frozen=True)
class StopRule:
    """Stopping criteria. A fit converges when an iteration's total squared centroid shift is below ``tolerance``."""

    tolerance: float = 1e-8
    max_passes: int = 300

    def __post_init__(self) -> None:
        if self.max_passes < 1:
            raise ValueError("a fit takes at least one pass")

    def ends(self, model: Model) -> bool:
        """Return whether the model has converged or reached the iteration limit."""
        return model.converged or model.passes >= self.max_passes


DEFAULT_STOP = StopRule()


@dataclass(frozen=True, eq=False)
class Model:
    """A centroid matrix with one row per cluster, plus the iteration count and convergence status."""

    centroids: np.ndarray
    passes: int = 0
    converged: bool = False

    def moved_to(self, centroids: np.ndarray, stop: StopRule = DEFAULT_STOP) -> Model:
        """Return the next iteration's model, with the given centroids and an updated convergence status."""
        return Model(
            centroids,
            self.passes + 1,
            shift(self.centroids, centroids) < stop.tolerance,
        )

    def transform(self, points: DataFrame) -> DataFrame:
        """Add each point's ``cluster`` and ``distance``."""
        return assign_clusters(points, self.centroids)


def shift(old: np.ndarray, new: np.ndarray) -> float:
    """Return the squared centroid shift, summed over all centroids and coordinates."""
    return float(np.square(new - old).sum())


def validate_initial_centroids(centroids: ArrayLike, width: int) -> np.ndarray:
    """Return the centroids as a matrix, checking that it is non-empty, finite and has ``width`` columns."""
    matrix = np.array(centroids, dtype=float)
    if (
        matrix.ndim != 2
        or matrix.shape[1] != width
        or not len(matrix)
        or not np.isfinite(matrix).all()
    ):
        raise ValueError(
            f"a start is one or more centroids with {width} finite coordinates each"
        )
    return matrix


def fit_each(
    training: TrainingSet,
    starts: Mapping[ModelKey, ArrayLike],
    stop: StopRule = DEFAULT_STOP,
    tie: float = 0.0,
) -> Iterator[tuple[ModelKey, Model]]:
    """Fit multiple models with Lloyd's algorithm using shared scans, yielding each model as soon as it finishes.

    Distances within ``tie`` of each other resolve to the lowest cluster index. Empty clusters are reset to the origin.
    """
    active = {
        key: Model(validate_initial_centroids(start, training.width))
        for key, start in starts.items()
    }
    while active:
        for key, totals in training.totals(
            {key: model.centroids for key, model in active.items()}, tie
        ).items():
            active[key] = active[key].moved_to(totals.means, stop)
            if stop.ends(active[key]):
                yield key, active.pop(key)


def fit_all(
    training: TrainingSet,
    starts: Mapping[ModelKey, ArrayLike],
    stop: StopRule = DEFAULT_STOP,
    tie: float = 0.0,
) -> dict[ModelKey, Model]:
    """Run ``fit_each`` and return all fitted models in the order of ``starts``."""
    fitted = dict(fit_each(training, starts, stop, tie))
    return {key: fitted[key] for key in starts}


def fit(
    training: TrainingSet,
    start: ArrayLike,
    stop: StopRule = DEFAULT_STOP,
    tie: float = 0.0,
) -> Model:
    """Fit one model on an ungrouped training set with Lloyd's algorithm."""
    return fit_all(training, {SINGLE_MODEL_KEY: start}, stop, tie)[SINGLE_MODEL_KEY]


def fit_each_sequentially(
    training: TrainingSet,
    starts: Mapping[ModelKey, ArrayLike],
    stop: StopRule = DEFAULT_STOP,
) -> Iterator[tuple[ModelKey, Model]]:
    """Fit each model with the legacy update order, which reassigns all points after every coordinate update."""
    for key, start in starts.items():
        model = Model(validate_initial_centroids(start, training.width))
        predicted = model.centroids
        while not stop.ends(model):
            centroids, predicted = _sequential_pass(
                training, key.group, model.centroids, predicted
            )
            model = model.moved_to(centroids, stop)
        yield key, model


def fit_sequentially(
    training: TrainingSet, start: ArrayLike, stop: StopRule = DEFAULT_STOP
) -> Model:
    """Fit one model on an ungrouped training set with the legacy update order."""
    return dict(fit_each_sequentially(training, {SINGLE_MODEL_KEY: start}, stop))[
        SINGLE_MODEL_KEY
    ]


def compute_totals(
    training: TrainingSet, centroids: np.ndarray, tie: float = 0.0
) -> ClusterTotals:
    """Compute cluster sizes, costs and means for the given centroids on an ungrouped training set."""
    return training.totals({SINGLE_MODEL_KEY: centroids}, tie)[SINGLE_MODEL_KEY]


def compute_totals_by_model(
    training: TrainingSet, models: Mapping[ModelKey, Model]
) -> dict[ModelKey, ClusterTotals]:
    """Compute cluster totals for multiple fitted models in one scan."""
    return training.totals({key: model.centroids for key, model in models.items()})


def compute_point_totals(
    points: DataFrame, centroids: np.ndarray, weight_expr: str = "1D"
) -> ClusterTotals:
    """Compute cluster totals directly from a DataFrame, avoiding the cost of building a training set for one scan."""
    k, width = centroids.shape
    totals_agg = ClusterTotals.aggregate(
        coordinates_sql("features", width), weight_expr
    )
    totals_df = assign_clusters(points, centroids).groupBy("cluster").agg(totals_agg)
    matrix = np.zeros((k, width + 2))
    for cluster, totals in totals_df.collect():
        matrix[cluster] = totals
    return ClusterTotals.from_matrix(matrix)


def compute_point_totals_by_k(
    points: DataFrame, models: Mapping[int, np.ndarray]
) -> dict[int, ClusterTotals]:
    """Compute cluster totals directly from a DataFrame for multiple models, keyed by k, in one scan."""
    width = next(iter(models.values())).shape[1]
    totals_agg = ClusterTotals.aggregate(coordinates_sql("features", width))
    matrices = {k: np.zeros((k, width + 2)) for k in models}
    for k, cluster, totals in (
        assign_each_k(points, models).groupBy("k", "cluster").agg(totals_agg).collect()
    ):
        matrices[k][cluster] = totals
    return {k: ClusterTotals.from_matrix(matrix) for k, matrix in matrices.items()}


def _sequential_pass(
    training: TrainingSet, group: Hashable, old: np.ndarray, predicted: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Update one coordinate at a time. Return the new centroids and a prediction for the next iteration.

    Each step depends on the previous one, which would require one scan per step. Instead, each scan speculatively
    evaluates later steps, assuming the earlier ones match the prediction. Steps are accepted up to the first
    misprediction and the rest refine the prediction, so the result is the same as running the steps one by one.
    """
    new, num_accepted = predicted.copy(), 0
    while num_accepted < old.size:
        steps = range(num_accepted, min(num_accepted + training.cheap_models, old.size))
        states = {
            ModelKey(group, step): np.append(new.flat[:step], old.flat[step:])
            for step in steps
        }
        prediction_valid = True
        for key, totals in training.totals(
            {key: state.reshape(old.shape) for key, state in states.items()}
        ).items():
            predicted = totals.means
            num_accepted = num_accepted + prediction_valid
            if not math.isclose(
                predicted.flat[key.name],
                new.flat[key.name],
                rel_tol=SUMMATION_TOLERANCE,
            ):
                new.flat[key.name], prediction_valid = predicted.flat[key.name], False
    return new, predicted
