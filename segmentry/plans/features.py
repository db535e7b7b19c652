"""Feature statistics, scaling and dimensionality reduction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, posexplode

from segmentry.bounded import nested_literal
from segmentry.clustering.projection import PrincipalComponents
from segmentry.functions.vectors import (
    coordinates_sql,
    distance,
    numbered_column_names,
    unpack_vector,
)
from segmentry.operators.feature_stats import (
    correlations,
    describe_features,
    feature_quantiles,
    rank_scale,
)
from segmentry.operators.points import count_points_per_vector
from segmentry.operators.scaling import log_standardize, scale_vectors
from segmentry.operators.users import (
    ALL_FEATURES,
    COUNTERS,
    feature_columns,
    user_features,
    parse_user_lines,
)
from segmentry.plans.inputs import ACTIVITY_WIDTH, ActivityDataset, wide_points
from segmentry.sources.tables import POINT_WIDTH, Export
from segmentry.workspace import checkpoint

PERCENTS = (1, 25, 50, 75, 90, 99)


def feature_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the range and spread of each activity feature. Invalid values are excluded per feature, not per row."""
    return describe_features(
        parse_user_lines(Export(spark, data_dir).table("users_dump"))
    )


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of each activity feature, to assess skewness before scaling."""
    return feature_quantiles(
        parse_user_lines(Export(spark, data_dir).table("users_dump")), PERCENTS
    )


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between activity features, as a guide to choosing masks."""
    return correlations(_load_user_features(spark, data_dir, ALL_FEATURES))


def feature_log_standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-transform and standardize the counters, so that a few top users do not dominate the clustering."""
    return log_standardize(
        _load_user_features(spark, data_dir, COUNTERS), feature_columns(COUNTERS)
    )


def feature_rank_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace each counter with the user's exact percentile rank among all users."""
    return rank_scale(
        _load_user_features(spark, data_dir, COUNTERS), feature_columns(COUNTERS)
    )


def vector_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's scaled activity vector, as used by the activity job, with one column per coordinate."""
    points = ActivityDataset(Export(spark, data_dir)).points
    return points.select(
        "line_no",
        "user_id",
        *unpack_vector("features", numbered_column_names("f", ACTIVITY_WIDTH)),
    )


def feature_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale the wide vectors with the activity job's formula and return one row per coordinate."""
    scaled = scale_vectors(wide_points(Export(spark, data_dir)), POINT_WIDTH)
    return scaled.select("point_id", posexplode("features").alias("dim", "scaled"))


def distinct_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate vectors into weighted points. The number of distinct vectors is an upper bound on k."""
    return count_points_per_vector(wide_points(Export(spark, data_dir))).drop(
        "features"
    )


def euclidean_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each wide vector's Euclidean distance from the global mean, as an initial outlier check."""
    points = wide_points(Export(spark, data_dir))
    mean = points.selectExpr(
        *[f"avg({coord})" for coord in coordinates_sql("features", POINT_WIDTH)]
    ).first()
    with_mean = points.withColumn("mean", nested_literal(mean, "array<double>"))
    return with_mean.select(
        "point_id", distance("features", "mean", POINT_WIDTH).alias("distance")
    )


def pca_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project wide vectors onto the first two principal components, for plotting or clustering in fewer dimensions."""
    points = wide_points(Export(spark, data_dir))
    pca = PrincipalComponents.of(points, POINT_WIDTH)
    explained_variance = lit(pca.explained(2)).cast("double")
    return pca.project(points, 2).select(
        "point_id", "pc1", "pc2", explained_variance.alias("explained")
    )


def _load_user_features(spark: SparkSession, data_dir: str, mask: str) -> DataFrame:
    return checkpoint(
        user_features(
            Export(spark, data_dir).table("users_dump"), mask, on_error="drop"
        )
    )
