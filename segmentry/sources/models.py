"""Save and load individual models as small Parquet tables."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from segmentry.bounded import collect_with_limit, create_small_df
from segmentry.clustering.kmeans import compute_point_totals
from segmentry.clustering.labelling import assign_clusters
from segmentry.operators.scaling import ActivitySpace, Bounds, fit_spaces
from segmentry.operators.users import AS_OF, user_features
from segmentry.sources.tables import SCHEMAS

ACTIVITY_MODEL_SCHEMA = "mask string, low array<double>, high array<double>, centroids array<array<double>>, as_of date"


def write_centroids(
    spark: SparkSession, path: str, feature_set: str, models: Iterable[np.ndarray]
) -> None:
    """Write models with different k in the ``start_centroids`` schema so they can initialize a later fit."""
    rows = [
        (feature_set, len(centroids), cluster, centroid)
        for centroids in models
        for cluster, centroid in enumerate(centroids.tolist())
    ]
    create_small_df(spark, rows, SCHEMAS["start_centroids"]).write.parquet(path)


@dataclass(frozen=True, eq=False)
class ActivityModel:
    """The feature selection, scaling bounds and centroids needed to score raw user records."""

    space: ActivitySpace
    centroids: np.ndarray
    as_of: date = AS_OF

    @classmethod
    def scaled_to(
        cls, dump_df: DataFrame, mask: str, centroids: np.ndarray, as_of: date = AS_OF
    ) -> ActivityModel:
        """Build a model from existing centroids, fitting the scaling bounds on the corresponding users dump."""
        users_df = user_features(dump_df, mask, as_of=as_of, on_error="drop")
        return cls(fit_spaces(users_df, [mask])[mask], centroids, as_of)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ActivityModel:
        """Load a model written by ``save``."""
        (row,) = collect_with_limit(
            spark.read.schema(ACTIVITY_MODEL_SCHEMA).parquet(path), "model", limit=1
        )
        return cls(
            ActivitySpace(row.mask, Bounds(tuple(row.low), tuple(row.high))),
            np.array(row.centroids),
            row.as_of,
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as a single row."""
        bounds = self.space.bounds
        row = (
            self.space.mask,
            bounds.low,
            bounds.high,
            self.centroids.tolist(),
            self.as_of,
        )
        create_small_df(spark, [row], ACTIVITY_MODEL_SCHEMA).write.parquet(path)

    def points(self, raw_df: DataFrame) -> DataFrame:
        """Add scaled ``features`` to batch or streaming user records, dropping rows with an invalid feature."""
        return self.space.points(
            user_features(raw_df, self.space.mask, as_of=self.as_of, on_error="drop")
        )

    def score(self, raw_df: DataFrame) -> DataFrame:
        """Return ``points`` with ``cluster``, ``distance`` and ``out_of_range`` (true outside the scaling bounds)."""
        scored_df = assign_clusters(self.points(raw_df), self.centroids)
        return scored_df.withColumn(
            "out_of_range", self.space.bounds.exceeded_by(self.space.columns)
        )

    def shares(self, raw_df: DataFrame) -> list[float]:
        """Return the fraction of user records assigned to each cluster."""
        return compute_point_totals(self.points(raw_df), self.centroids).shares
