"""Bisecting k-means: hierarchical clustering in which fine segments nest inside coarser ones."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from segmentry.clustering.convergence import FitOutcome
from segmentry.clustering.kmeans import DEFAULT_STOP, StopRule, compute_totals, shift
from segmentry.clustering.projection import PrincipalComponents
from segmentry.clustering.seeding import rows_to_centroids
from segmentry.clustering.training import ClusterTotals, TrainingSet
from segmentry.functions.kernels import (
    cluster_totals,
    assign_leaves,
    weighted_moments,
    to_matrix,
)


@dataclass(frozen=True, eq=False)
class Node:
    """A cluster in the tree. ``path`` encodes the branches taken from the root as a string of 0s and 1s."""

    path: str
    size: int
    mean: np.ndarray


@dataclass(frozen=True, eq=False)
class Split:
    """Two centres and the totals of the points assigned to each."""

    centres: np.ndarray
    totals: ClusterTotals

    @property
    def gain(self) -> float:
        """The reduction in the within-cluster sum of squares from this split."""
        (left_weight, right_weight), means = self.totals.weights, self.totals.means
        return (
            left_weight
            * right_weight
            / (left_weight + right_weight)
            * float(np.square(means[0] - means[1]).sum())
        )


class Tree:
    """A binary cluster tree, stored as nodes in creation order and the splits that produced them."""

    def __init__(self, root: Node):
        self.nodes = [root]
        self.splits: list[tuple[int, np.ndarray]] = []
        self.outcome = FitOutcome(0, converged=True)
        """The total passes over all attempted splits, and whether they all converged."""

    def divide(self, node_id: int, split: Split) -> list[int]:
        """Split a leaf into two children and return their node indices."""
        self.splits.append((node_id, split.centres))
        for side, (size, mean) in enumerate(
            zip(split.totals.sizes, split.totals.means)
        ):
            self.nodes.append(Node(f"{self.nodes[node_id].path}{side}", size, mean))
        return [len(self.nodes) - 2, len(self.nodes) - 1]

    def transform(self, points: DataFrame) -> DataFrame:
        """Add a ``path`` column that identifies each point's leaf."""
        splits = list(self.splits)
        paths = [node.path for node in self.nodes]
        width = len(self.nodes[0].mean)

        @arrow_udf("string")
        def path(vectors: pa.Array) -> pa.Array:
            return pa.array(paths).take(
                assign_leaves(to_matrix(vectors, width), splits)
            )

        return points.withColumn("path", path("features"))


def fit_bisecting_tree(
    training: TrainingSet, max_leaves: int, stop_rule: StopRule = DEFAULT_STOP
) -> Tree:
    """Split the highest-gain leaf until the tree has ``max_leaves`` leaves, or one per distinct vector.

    Each split is a 2-means fit with ``stop_rule`` as its stopping criterion.
    """
    root_totals = compute_totals(training, np.zeros((1, training.width)))
    tree = Tree(Node("", root_totals.sizes[0], root_totals.means[0]))
    candidate_splits, pending_leaves = {}, [0]
    while len(tree.splits) + 1 < max_leaves:
        splits, outcome = _bisect_leaves(training, tree, pending_leaves, stop_rule)
        tree.outcome = FitOutcome(
            tree.outcome.passes + outcome.passes,
            tree.outcome.converged and outcome.converged,
        )
        candidate_splits |= splits
        if not candidate_splits:
            break
        best_leaf = max(
            candidate_splits, key=lambda node_id: candidate_splits[node_id].gain
        )
        pending_leaves = tree.divide(best_leaf, candidate_splits.pop(best_leaf))
    return tree


def _bisect_leaves(
    training: TrainingSet, tree: Tree, node_ids: list[int], stop_rule: StopRule
) -> tuple[dict[int, Split], FitOutcome]:
    """Fit a split with two non-empty clusters for each given leaf that has at least two distinct vectors."""
    best_splits = _evaluate_splits(
        training, tree, _init_split_centres(training, tree, node_ids)
    )
    for node_id in set(node_ids) - set(best_splits):
        leaf_points = tree.transform(training.distinct).filter(
            col("path") == tree.nodes[node_id].path
        )
        seed_rows = leaf_points.orderBy("features").limit(2).collect()
        if len(seed_rows) == 2:
            best_splits |= _evaluate_splits(
                training, tree, {node_id: rows_to_centroids(seed_rows)}
            )

    def get_unconverged_centres(splits: dict[int, Split]) -> dict[int, np.ndarray]:
        means = {node_id: split.totals.means for node_id, split in splits.items()}
        return {
            node_id: means[node_id]
            for node_id in means
            if shift(splits[node_id].centres, means[node_id]) >= stop_rule.tolerance
        }

    passes = 1
    unconverged = get_unconverged_centres(best_splits)
    while unconverged and passes < stop_rule.max_passes:
        updated_splits = _evaluate_splits(training, tree, unconverged)
        passes = passes + 1
        unconverged = get_unconverged_centres(updated_splits)
        best_splits |= updated_splits
    return best_splits, FitOutcome(passes, converged=not unconverged).reported(
        "a split of the tree"
    )


def _init_split_centres(
    training: TrainingSet, tree: Tree, node_ids: list[int]
) -> dict[int, np.ndarray]:
    """Initialize two centres per leaf, one standard deviation either side of its mean on the first principal axis."""
    splits = list(tree.splits)
    origins = {node_id: tree.nodes[node_id].mean for node_id in node_ids}

    def compute_leaf_moments(
        slot: int, vectors: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        leaf_ids = assign_leaves(vectors, splits)
        return np.array(
            [
                weighted_moments(vectors, weights * (leaf_ids == node_id), origin)
                for node_id, origin in origins.items()
            ]
        )

    centres = {}
    for node_id, moments in zip(
        node_ids,
        training.sum(
            compute_leaf_moments,
            (len(node_ids), training.width + 1, training.width + 1),
        ),
    ):
        pca = PrincipalComponents.from_moments(moments, origins[node_id])
        offset = pca.axes[0] * np.sqrt(pca.variances[0])
        centres[node_id] = np.array([pca.mean - offset, pca.mean + offset])
    return centres


def _evaluate_splits(
    training: TrainingSet, tree: Tree, centres: dict[int, np.ndarray]
) -> dict[int, Split]:
    """Evaluate a pair of centres for each given leaf in a single scan, dropping splits with an empty cluster."""
    splits = list(tree.splits)

    def compute_leaf_totals(
        slot: int, vectors: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        leaf_ids = assign_leaves(vectors, splits)
        leaf_masks = {node_id: leaf_ids == node_id for node_id in centres}
        return np.array(
            [
                cluster_totals(vectors[mask], weights[mask], centres[node_id])
                for node_id, mask in leaf_masks.items()
            ]
        )

    leaf_totals = map(
        ClusterTotals.from_matrix,
        training.sum(compute_leaf_totals, (len(centres), 2, training.width + 2)),
    )
    return {
        node_id: Split(centres[node_id], totals)
        for node_id, totals in zip(centres, leaf_totals)
        if totals.weights.all()
    }
