"""Schemas and readers for the Parquet tables in a community export folder."""

from __future__ import annotations

from collections import defaultdict
from functools import cached_property

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from segmentry.bounded import collect_with_limit

DUMP_SCHEMA = "line_no bigint, raw_line string"
FEED_SCHEMA = "feed_no bigint, batch_no int, exported_at timestamp_ntz, raw_line string"

SCHEMAS = {
    "users_dump": DUMP_SCHEMA,
    "posts_dump": DUMP_SCHEMA,
    "users_feed": FEED_SCHEMA,
    "posts_feed": FEED_SCHEMA,
    "user_points": "point_id bigint, user_id string, features array<double>",
    "start_centroids": "feature_set string, k int, cluster_no int, centroid array<double>",
    "tag_vocabulary": "tag_name string, slot int",
}

# Dimension of the feature vectors in user_points.
POINT_WIDTH = 16


def read_table(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Read the Parquet table at ``path`` using the schema declared for ``name``."""
    return spark.read.schema(SCHEMAS[name]).parquet(path)


class StartCentroids:
    """Looks up initial centroids in a ``start_centroids`` table, which is loaded lazily on first use."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path

    def __call__(self, feature_set: str, k: int) -> np.ndarray:
        """Return the centroids for a feature set and cluster count, one row per cluster."""
        centroids_by_cluster = self._models.get((feature_set, k), {})
        if sorted(centroids_by_cluster) != list(range(k)):
            raise ValueError(
                f"{self._path} has no complete model for {feature_set!r} with k = {k}"
            )
        return np.array(
            [centroids_by_cluster[cluster] for cluster in range(k)], dtype=float
        )

    @cached_property
    def _models(self) -> dict[tuple[str, int], dict[int, list[float]]]:
        models = defaultdict(dict)
        for row in collect_with_limit(
            read_table(self._spark, "start_centroids", self._path), "start centroids"
        ):
            models[row.feature_set, row.k][row.cluster_no] = row.centroid
        return models


class Export:
    """Reader for a folder containing ``<name>.parquet`` for each table in ``SCHEMAS``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.centroids = StartCentroids(spark, f"{folder}/start_centroids.parquet")

    def table(self, name: str) -> DataFrame:
        """Read a table using its declared schema."""
        return read_table(self.spark, name, f"{self.folder}/{name}.parquet")

    def vocabulary(self) -> list[str]:
        """Return the tag vocabulary for wide profiles, ordered by ``slot``."""
        rows = collect_with_limit(self.table("tag_vocabulary"), "vocabulary entries")
        return [row.tag_name for row in sorted(rows, key=lambda row: row.slot)]
