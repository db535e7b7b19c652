"""Validation and deduplication of feature vectors."""

from __future__ import annotations

import sys

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_min,
    array_position,
    array_remove,
    array_size,
    col,
    concat,
    count,
    isnull,
    lit,
    raise_error,
    size,
    transform,
    when,
)

from segmentry.functions.values import empty_to_null

MAX_FLOAT = sys.float_info.max


def rejection_reason(num_features: int) -> Column:
    """Return the first reason ``features`` is invalid for clustering, or NULL if it is valid."""
    return (
        when(isnull("features"), "null_vector").when(
            size("features") != num_features, "wrong_length"
        )
        # With no match, array_contains is NULL only if an element is NULL. Unlike a lambda, it supports codegen.
        .when(
            isnull(array_contains(array_remove("features", MAX_FLOAT), MAX_FLOAT)),
            "null_element",
        )
        # Spark sorts NaN above infinity, so array_max detects both.
        .when(
            (array_max("features") > MAX_FLOAT) | (array_min("features") < -MAX_FLOAT),
            "not_finite",
        )
    )


def valid_points(df: DataFrame, num_features: int) -> DataFrame:
    """Return the rows whose ``features`` consist of exactly ``num_features`` finite numbers."""
    return df.filter(rejection_reason(num_features).isNull())


def fail_on_invalid_point(df: DataFrame, num_features: int) -> DataFrame:
    """Pass rows through unchanged, failing the job with the rejection reason if a vector is invalid."""
    reason = rejection_reason(num_features)
    error = raise_error(
        concat(
            lit(f"points need {num_features} finite features, but one has the defect "),
            reason,
        )
    )
    return df.withColumn(
        "features", when(reason.isNull(), col("features")).otherwise(error)
    )


def rejected_points(df: DataFrame, num_features: int) -> DataFrame:
    """Return invalid rows with ``reason``, ``n_elements`` and, for NULL or non-finite elements, ``first_bad_dim``."""
    reason = col("reason")
    invalid_flags = when(reason == "null_element", transform("features", isnull)).when(
        reason == "not_finite",
        transform("features", lambda value: F.abs(value) > MAX_FLOAT),
    )
    rejected = df.withColumn("reason", rejection_reason(num_features)).filter(
        reason.isNotNull()
    )
    return rejected.withColumns(
        {
            "n_elements": array_size("features"),
            "first_bad_dim": (array_position(invalid_flags, True) - 1).cast("int"),
        }
    )


def distinct_points(points: DataFrame, id_column: str) -> DataFrame:
    """Deduplicate points by vector, keeping the lowest id and adding the row count as ``weight``."""
    return points.groupBy("features").agg(
        F.min(id_column).alias(id_column), count("*").alias("weight")
    )


def count_points_per_vector(points: DataFrame) -> DataFrame:
    """Return ``first_point_id``, ``n_points`` and ``n_users`` (distinct non-empty user ids) per distinct vector."""
    per_user = points.groupBy(
        "features", empty_to_null(col("user_id")).alias("user_id")
    ).agg(F.min("point_id").alias("point_id"), count("*").alias("n"))
    return per_user.groupBy("features").agg(
        F.min("point_id").alias("first_point_id"),
        F.sum("n").alias("n_points"),
        count("user_id").alias("n_users"),
    )
