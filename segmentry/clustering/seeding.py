"""Centroid initialisation.

Randomness comes from hashing each vector with the seed, so samples are independent of row order and
partitioning, and are deterministic across task retries.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Hashable

import numpy as np
from pyspark.sql import Row
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    explode,
    lit,
    log,
    sequence,
    try_divide,
    xxhash64,
)

from segmentry.bounded import nested_literal
from segmentry.clustering.kmeans import compute_totals
from segmentry.clustering.labelling import assign_clusters
from segmentry.clustering.training import ModelKey, TrainingSet
from segmentry.functions.chance import DEFAULT_SEED, uniform
from segmentry.functions.kernels import squared_distances
from segmentry.operators.skew import top_per_group

OVERSAMPLING_ROUNDS = 4
CANDIDATES_PER_CLUSTER = 2
TRIES_PER_SEED = 4


def draw_vectors(
    training: TrainingSet, k: int, seed: int = DEFAULT_SEED, draws: int = 1
) -> dict[ModelKey, list[Row]]:
    """Sample ``k`` distinct vectors per group, uniformly and without replacement, in one scan.

    Returns ``draws`` independent samples per group, keyed by group and draw number. Any prefix of a sample is
    itself a uniform sample for a smaller k.
    """
    group_name = nested_literal(
        [str(group) for group in training.groups], "array<string>"
    )[col("slot")]
    hashed_df = training.distinct.withColumn(
        "draw", explode(sequence(lit(0), lit(draws - 1)))
    ).withColumn("ticket", xxhash64(lit(seed), "draw", group_name, "features"))
    samples = defaultdict(list)
    sampled_rows = top_per_group(
        hashed_df, ["slot", "draw"], ["ticket", "features"], k
    ).collect()
    for row in sorted(sampled_rows, key=lambda row: row.rank):
        samples[ModelKey(training.groups[row.slot], row.draw)].append(row)
    for group in training.groups:
        _require_distinct_vectors(len(samples[ModelKey(group, 0)]), k, group)
    return dict(samples)


def rows_to_centroids(rows: list[Row]) -> np.ndarray:
    """Stack the ``features`` of sampled rows into a matrix of initial centroids."""
    return np.array([row.features for row in rows])


def draw_spread_vectors(
    training: TrainingSet, k: int, seed: int = DEFAULT_SEED
) -> list[Row]:
    """Sample ``k`` distinct rows that tend to be far apart, using scalable k-means++ (Bahmani et al., 2012).

    Each oversampling round samples a batch of candidates in one scan, weighting each row by its weight times
    its squared distance to the nearest existing candidate. The initial centroids are then selected from the
    candidates, each weighted by the points nearest to it.
    """
    batch_size = CANDIDATES_PER_CLUSTER * k
    candidates: list[Row] = []
    for round_idx in range(OVERSAMPLING_ROUNDS):
        df = training.distinct
        df = (
            assign_clusters(df, rows_to_centroids(candidates))
            if candidates
            else df.withColumn("distance", lit(1.0))
        )
        # Taking the smallest exponentially distributed keys gives a weighted sample without replacement.
        sample_key = try_divide(
            -log(uniform(seed, lit(round_idx), "features")),
            col("weight") * col("distance") ** 2,
        )
        keyed_df = df.select(*training.distinct.columns, sample_key.alias("wait"))
        sampled_rows = (
            keyed_df.orderBy(asc_nulls_last("wait"), "features")
            .limit(batch_size)
            .collect()
        )
        candidates += [row for row in sampled_rows if row.wait is not None]
    _require_distinct_vectors(len(candidates), k)
    vectors = rows_to_centroids(candidates)
    selected = _greedy_kmeans_plus_plus(
        vectors,
        compute_totals(training, vectors).weights,
        k,
        np.random.default_rng(seed),
    )
    return [candidates[idx] for idx in selected]


def _greedy_kmeans_plus_plus(
    vectors: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> list[int]:
    """Select ``k`` vector indices with weighted k-means++, keeping the lowest-cost trial at each step."""
    selected = [rng.choice(len(vectors), p=weights / weights.sum())]
    min_sq_distances = squared_distances(vectors, vectors[selected])[0]
    while len(selected) < k:
        trials = rng.choice(
            len(vectors),
            TRIES_PER_SEED,
            p=weights * min_sq_distances / (weights @ min_sq_distances),
        )
        trial_sq_distances = np.minimum(
            min_sq_distances, squared_distances(vectors, vectors[trials])
        )
        best_trial = (trial_sq_distances @ weights).argmin()
        selected.append(trials[best_trial])
        min_sq_distances = trial_sq_distances[best_trial]
    return selected


def _require_distinct_vectors(
    num_distinct: int, k: int, group: Hashable = None
) -> None:
    if num_distinct < k:
        group_suffix = "" if group is None else f" for {group}"
        raise ValueError(
            f"{k} clusters need {k} distinct vectors, but there are only {num_distinct}{group_suffix}"
        )
