"""Training data prepared for iterative model fitting."""

from __future__ import annotations

import math
from collections.abc import Hashable, Mapping, Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, expr, lit

from segmentry.bounded import nested_literal
from segmentry.clustering.blocks import Statistic, pack_blocks, sum_blocks
from segmentry.clustering.labelling import assign_candidate_models, models_literal
from segmentry.functions.kernels import cluster_totals
from segmentry.functions.vectors import Metric, can_unroll, numbered_column_names
from segmentry.operators.points import fail_on_invalid_point
from segmentry.workspace import cached, checkpoint

# Below this many coordinates, a task's startup overhead exceeds its compute time.
MIN_VALUES_PER_TASK = 250_000
# Approximate number of coordinates one core can label in the time it takes to plan and schedule a scan.
VALUES_PER_OVERHEAD = 1_500_000
MAX_CHEAP_MODELS = 16


class ModelKey(NamedTuple):
    """Identifies a model by the group it is fitted to and its name within that group."""

    group: Hashable = None
    name: Hashable = None


@dataclass(frozen=True)
class ClusterTotals:
    """Per-cluster aggregates from one pass: total weight, sum of squared distances and coordinate sums."""

    weights: np.ndarray
    costs: np.ndarray
    sums: np.ndarray

    @staticmethod
    def aggregate(value_columns: Sequence[str], weight: str = "1D") -> Column:
        """Aggregate a cluster's coordinate and ``distance`` columns into one row of the totals matrix."""
        sums = [
            f"sum({weight} * {measure})"
            for measure in ("1D", "pow(distance, 2D)", *value_columns)
        ]
        return expr(f"array({', '.join(sums)})")

    @classmethod
    def from_matrix(cls, matrix: np.ndarray) -> ClusterTotals:
        """Build totals from a matrix with one ``[weight, cost, *sums]`` row per cluster."""
        return cls(matrix[:, 0], matrix[:, 1], matrix[:, 2:])

    @property
    def means(self) -> np.ndarray:
        """The mean of each cluster, or the zero vector for an empty cluster."""
        return self.sums / np.where(self.weights > 0, self.weights, 1.0)[:, None]

    @property
    def sizes(self) -> list[int]:
        """The cluster weights rounded to integer point counts."""
        return [round(weight) for weight in self.weights]

    @property
    def shares(self) -> list[float]:
        """Each cluster's share of the total weight."""
        return (self.weights / (self.weights.sum() or 1.0)).tolist()

    @property
    def cost(self) -> float:
        """The sum of squared distances from all points to their centroids."""
        return float(self.costs.sum())


class TrainingSet:
    """Points deduplicated into one weighted row per vector, then validated, checkpointed and cached.

    Many users have identical vectors, so deduplication reduces the rows read per pass and avoids hot keys.
    If an executor is lost, only its checkpoint partitions are re-read, not the source dump.

    Points can be divided by ``group_column`` into the listed ``groups``, such as masks or cohorts. Groups are
    spread across all partitions, and one pass evaluates any number of models per group. With ``id_column``, each
    row keeps the minimum id of its points. Use as a context manager to release the cache on exit.
    """

    def __init__(
        self,
        points: DataFrame,
        width: int,
        *,
        group_column: str | None = None,
        groups: Sequence[Hashable] = (None,),
        weight_column: str | None = None,
        id_column: str | None = None,
    ):
        self.width = width
        self.groups = list(groups)
        self.values = numbered_column_names("x", width)
        self._caches = ExitStack()

        agg_exprs = [
            F.sum(
                col(weight_column).cast("double") if weight_column else lit(1.0)
            ).alias("weight")
        ]
        if id_column:
            agg_exprs.append(F.min(id_column).alias(id_column))
        indexed_df = points.withColumn("slot", self._slot(points, group_column)).filter(
            col("slot") >= 0
        )
        self.distinct = checkpoint(
            fail_on_invalid_point(
                indexed_df.groupBy("slot", "features").agg(*agg_exprs), width
            )
        )
        """Deduplicated rows with ``features``, ``weight`` and ``slot``, the group's index in ``groups``."""

    def __enter__(self) -> TrainingSet:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._caches.close()

    @cached_property
    def size(self) -> int:
        """The number of deduplicated rows across all groups."""
        return self.distinct.count()

    @cached_property
    def cheap_models(self) -> int:
        """The number of models one scan can evaluate before their cost exceeds the overhead of another scan."""
        cores = min(
            self._tasks, self.distinct.sparkSession.sparkContext.defaultParallelism
        )
        return max(
            1,
            min(
                MAX_CHEAP_MODELS,
                cores * VALUES_PER_OVERHEAD // max(1, self.size * self.width),
            ),
        )

    def totals(
        self, models: Mapping[ModelKey, np.ndarray], tie: float = 0.0
    ) -> dict[ModelKey, ClusterTotals]:
        """Assign each point to its nearest centroid in every model of its group and aggregate by cluster, in one scan."""
        if not models:
            return {}
        use_sql = all(can_unroll(*centroids.shape) for centroids in models.values())
        matrices = (
            self._totals_in_sql(models, tie)
            if use_sql
            else self._totals_in_blocks(models, tie)
        )
        return {
            key: ClusterTotals.from_matrix(matrix[: len(models[key])])
            for key, matrix in zip(models, matrices)
        }

    def labelled(
        self,
        models: Mapping[ModelKey, np.ndarray],
        metric: Metric = Metric.EUCLIDEAN,
        tie: float = 0.0,
    ) -> DataFrame:
        """Apply ``assign_candidate_models`` to the weighted rows. ``model`` is the model's index in ``models``."""
        candidate_models = models_literal(self._by_slot(models))[col("slot")]
        return assign_candidate_models(
            self._rows,
            self.values,
            candidate_models,
            max(map(len, models.values())),
            metric,
            tie,
        )

    def sum(self, statistic: Statistic, shape: tuple[int, ...]) -> np.ndarray:
        """Sum a NumPy statistic over all rows in one scan."""
        return sum_blocks(self._blocks, self.width, self._tasks, statistic, shape)

    def _totals_in_sql(
        self, models: Mapping[ModelKey, np.ndarray], tie: float
    ) -> np.ndarray:
        labelled_df = self.labelled(models, tie=tie)
        totals_df = labelled_df.groupBy("model", "cluster").agg(
            ClusterTotals.aggregate(self.values, "weight")
        )
        matrices = np.zeros(self._shape(models))
        for model_idx, cluster, totals in totals_df.collect():
            matrices[model_idx, cluster] = totals
        return matrices

    def _totals_in_blocks(
        self, models: Mapping[ModelKey, np.ndarray], tie: float
    ) -> np.ndarray:
        models_by_slot = self._by_slot(models)
        shape = self._shape(models)

        def compute_block_totals(
            slot: int, vectors: np.ndarray, weights: np.ndarray
        ) -> np.ndarray:
            matrices = np.zeros(shape)
            for model_idx, centroids in models_by_slot[slot]:
                matrices[model_idx, : len(centroids)] = cluster_totals(
                    vectors, weights, centroids, tie
                )
            return matrices

        return self.sum(compute_block_totals, shape)

    def _shape(self, models: Mapping[ModelKey, np.ndarray]) -> tuple[int, int, int]:
        return len(models), max(map(len, models.values())), self.width + 2

    def _by_slot(
        self, models: Mapping[ModelKey, np.ndarray]
    ) -> list[list[tuple[int, np.ndarray]]]:
        models_by_group = {group: [] for group in self.groups}
        for model_idx, (key, centroids) in enumerate(models.items()):
            models_by_group[key.group].append((model_idx, centroids))
        return list(models_by_group.values())

    def _slot(self, points: DataFrame, group_column: str | None) -> Column:
        """Return the index of each point's group in ``groups``, or -1 if it is not listed."""
        if group_column is None:
            return lit(0)
        groups = nested_literal(
            self.groups, f"array<{points.schema[group_column].dataType.simpleString()}>"
        )
        return (array_position(groups, col(group_column)) - 1).cast("int")

    @cached_property
    def _tasks(self) -> int:
        num_partitions = self.distinct.rdd.getNumPartitions()
        if num_partitions <= 1:
            return 1
        return max(
            1,
            min(
                num_partitions, math.ceil(self.size * self.width / MIN_VALUES_PER_TASK)
            ),
        )

    @cached_property
    def _rows(self) -> DataFrame:
        # Values are never NULL, but coalesce marks them non-nullable so that codegen omits the null checks.
        value_exprs = [
            f"coalesce(features[{dim}], 0D) AS {name}"
            for dim, name in enumerate(self.values)
        ]
        cached_df = self._caches.enter_context(
            cached(self.distinct.selectExpr("slot", "weight", *value_exprs))
        )
        return cached_df.coalesce(self._tasks)

    @cached_property
    def _blocks(self) -> DataFrame:
        return self._caches.enter_context(
            cached(pack_blocks(self.distinct.coalesce(self._tasks), self.width))
        )
