"""Mini-batch k-means (Sculley, 2010), for datasets where a full scan per update is too expensive."""

from __future__ import annotations

import numpy as np
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    explode_outer,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from segmentry.clustering.convergence import NOT_STARTED, GainRule, FitOutcome
from segmentry.clustering.kmeans import (
    Model,
    validate_initial_centroids,
    compute_point_totals,
)
from segmentry.functions.chance import DEFAULT_SEED
from segmentry.functions.vectors import distances_to
from segmentry.operators.points import fail_on_invalid_point
from segmentry.workspace import checkpoint_to_parquet

BATCH_FRACTION = 0.125
# Gain is the relative cost reduction per epoch. Each epoch counts as one pass.
MINIBATCH_STOP = GainRule(min_gain=1e-3)
BUCKETS_PER_BATCH = 3
# A cluster that loses more than this fraction of its points in an epoch has not converged, even if the cost plateaus.
MAX_SETTLED_LOSS = 0.1


def fit_minibatch(
    points: DataFrame,
    width: int,
    start: ArrayLike,
    batch_share: float = BATCH_FRACTION,
    stop: GainRule = MINIBATCH_STOP,
    seed: int = DEFAULT_SEED,
) -> Model:
    """Fit k-means, updating the centroids after each batch of about ``batch_share`` of the points.

    The points must have a ``point_id`` and are written once, partitioned into random buckets. Each epoch regroups the
    buckets into new batches, and each update reads only its batch's partitions. Running cluster totals are initialised
    from all points and each batch replaces a proportional fraction of them, so no single batch can push a centroid
    towards a different local minimum. A cluster that stays empty for a whole epoch is reset to the origin.
    """
    if not 0 < batch_share <= 1:
        raise ValueError("a batch is a share of the points above 0 and at most 1")
    centroids = validate_initial_centroids(start, width)
    buckets = round(1 / batch_share) * BUCKETS_PER_BATCH
    bucketed_df = checkpoint_to_parquet(
        bucket_points(
            fail_on_invalid_point(points, width), centroids.mean(axis=0), buckets, seed
        ),
        ["bucket"],
    )
    rng = np.random.default_rng(seed)
    totals = compute_point_totals(bucketed_df, centroids, "weight")
    centroids = totals.means
    weights = totals.weights
    sums = totals.sums
    cost = totals.cost
    outcome, sizes = NOT_STARTED, totals.weights
    while not stop.ends(outcome):
        prev_cost = cost
        cost = 0.0
        prev_sizes = sizes
        sizes = np.zeros(len(centroids))
        for batch in rng.permutation(buckets).reshape(-1, BUCKETS_PER_BATCH).tolist():
            totals = compute_point_totals(
                bucketed_df.filter(col("bucket").isin(batch)), centroids, "weight"
            )
            if totals.weights.any():
                weights = (1 - batch_share) * weights + totals.weights
                sums = (1 - batch_share) * sums + totals.sums
                centroids = np.divide(
                    sums,
                    weights[:, None],
                    out=centroids.copy(),
                    where=weights[:, None] > 0,
                )
                cost += totals.cost
                sizes += totals.weights
        is_empty = sizes == 0
        centroids[is_empty] = sums[is_empty] = weights[is_empty] = 0.0
        is_stable = bool((sizes >= (1 - MAX_SETTLED_LOSS) * prev_sizes).all())
        outcome = FitOutcome(
            outcome.passes + 1, is_stable and cost >= prev_cost * (1 - stop.min_gain)
        )
    outcome.reported("mini-batch k-means")
    return Model(centroids, outcome.passes, outcome.converged)


def bucket_points(
    points: DataFrame, centre: np.ndarray, buckets: int, seed: int
) -> DataFrame:
    """Hash points into buckets, returning ``features``, ``weight`` and ``bucket``. Each point's weights sum to 1.

    A point's replication factor is its squared distance from ``centre`` divided by the mean squared distance (Bachem
    et al., 2018). Uniformly sampled batches would usually miss the few outliers that can dominate the cost.
    """
    distances_df = points.withColumn("remoteness", distances_to([centre])[0] ** 2)
    mean_sq_distance = distances_df.agg(avg("remoteness")).first()[0] or 1.0
    num_copies = greatest(
        floor(least(col("remoteness") / mean_sq_distance, lit(buckets))), lit(1)
    )
    first_bucket = pmod(xxhash64(lit(seed), "point_id"), lit(buckets))
    return (
        distances_df.select(
            "features", first_bucket.alias("first"), num_copies.alias("copies")
        )
        .withColumn("copy", explode_outer(sequence(lit(0), col("copies") - 1)))
        .selectExpr(
            "features",
            "1 / copies AS weight",
            f"(first + copy * {buckets} DIV copies) % {buckets} AS bucket",
        )
    )
