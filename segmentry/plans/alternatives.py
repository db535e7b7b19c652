"""Alternatives to k-means for finding similar users."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, posexplode_outer

from segmentry.bounded import nested_literal, create_small_df
from segmentry.clustering.bisecting import fit_bisecting_tree
from segmentry.clustering.convergence import GainRule
from segmentry.clustering.density import density_clusters
from segmentry.clustering.kmeans import DEFAULT_STOP, StopRule
from segmentry.clustering.kmedians import assign_to_medians, fit_kmedians
from segmentry.clustering.mixture import MIXTURE_STOP, fit_mixture
from segmentry.clustering.neighbours import nearest_neighbours
from segmentry.clustering.seeding import draw_vectors, rows_to_centroids
from segmentry.clustering.training import TrainingSet
from segmentry.functions.chance import DEFAULT_SEED
from segmentry.functions.vectors import numbered_column_names, unpack_vector
from segmentry.plans.inputs import (
    ACTIVITY_K,
    ACTIVITY_WIDTH,
    ActivityDataset,
    wide_points,
)
from segmentry.sources.tables import POINT_WIDTH, Export
from segmentry.workspace import new_temp_path


def similar_users(spark: SparkSession, data_dir: str, neighbours: int = 5) -> DataFrame:
    """Find the nearest neighbours of each wide vector without an all-pairs comparison."""
    return nearest_neighbours(
        wide_points(Export(spark, data_dir)), POINT_WIDTH, neighbours
    )


def bisecting_segments(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    leaves: int = 8,
    stop: StopRule = DEFAULT_STOP,
) -> DataFrame:
    """Build a segment hierarchy with bisecting k-means. Writes the tree with each node's size and mean."""
    points = wide_points(Export(spark, data_dir))
    with TrainingSet(points, POINT_WIDTH) as training:
        tree = fit_bisecting_tree(training, leaves, stop)
    rows = [(node.path, node.size, node.mean.tolist()) for node in tree.nodes]
    nodes = create_small_df(spark, rows, "path string, n bigint, mean array<double>")
    tree.outcome.added_to(nodes).write.parquet(output or new_temp_path(spark, "tree"))
    return tree.transform(points).select("point_id", "path")


def gaussian_mixture_segments(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    k: int = 6,
    stop: GainRule = MIXTURE_STOP,
) -> DataFrame:
    """Fit a Gaussian mixture and return soft assignments. Writes the weights, means and diagonal covariances."""
    export = Export(spark, data_dir)
    points = wide_points(export)
    with TrainingSet(points, POINT_WIDTH) as training:
        mixture = fit_mixture(training, export.centroids("points", k), stop)
    components = zip(
        count(), mixture.weights, mixture.means.tolist(), mixture.variances.tolist()
    )
    schema = "component int, weight double, mean array<double>, covariance_diagonal array<double>"
    model_df = mixture.outcome.added_to(create_small_df(spark, components, schema))
    model_df.write.parquet(output or new_temp_path(spark, "mixture"))
    memberships = posexplode_outer("probabilities").alias("component", "probability")
    return mixture.transform(points).select("point_id", memberships)


def kmedians_segments(
    spark: SparkSession, data_dir: str, k: int = ACTIVITY_K, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Segment users by activity with k-medians, which is robust to outliers."""
    points = ActivityDataset(Export(spark, data_dir)).points
    with TrainingSet(points, ACTIVITY_WIDTH) as training:
        (initial_rows,) = draw_vectors(training, k, seed).values()
        model = fit_kmedians(training, rows_to_centroids(initial_rows))
    centroid = nested_literal(model.centroids.tolist(), "array<array<double>>")[
        col("cluster")
    ]
    return (
        assign_to_medians(points, model.centroids)
        .withColumn("centre", centroid)
        .select(
            "line_no",
            "user_id",
            "cluster",
            *unpack_vector("centre", numbered_column_names("c", ACTIVITY_WIDTH)),
            lit(model.passes).alias("passes"),
            lit(model.converged).alias("converged"),
        )
    )


def density_segments(
    spark: SparkSession, data_dir: str, radius: float = 0.02, min_points: int = 5
) -> DataFrame:
    """Segment users with density-based clustering, which needs no k. Isolated accounts are labelled as noise."""
    points = ActivityDataset(Export(spark, data_dir)).points
    clustered = density_clusters(points, ACTIVITY_WIDTH, "line_no", radius, min_points)
    return clustered.select("line_no", "user_id", "role", "segment")
