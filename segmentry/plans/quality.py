"""Data quality checks to review before relying on results from new data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from segmentry.jobs.loading import validate_points, validate_users
from segmentry.operators.quality import (
    find_duplicate_accounts,
    find_orphan_askers,
    profile_attributes,
    audit_posts,
    audit_users,
)
from segmentry.sources.tables import POINT_WIDTH, Export
from segmentry.workspace import new_temp_path


def users_bad_values(
    spark: SparkSession, data_dir: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """List every value that would fail the activity job, and quarantine its line."""
    lines = Export(spark, data_dir).table("users_dump")
    return validate_users(
        lines, output or new_temp_path(spark, "screened-users"), strict
    )


def dump_line_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account for every line of both dumps: kept, or dropped and why."""
    export = Export(spark, data_dir)
    return _union_dumps(
        audit_users(export.table("users_dump")), audit_posts(export.table("posts_dump"))
    )


def dump_attribute_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the attributes present in each dump and their completeness."""
    export = Export(spark, data_dir)
    return _union_dumps(
        profile_attributes(export.table("users_dump")),
        profile_attributes(export.table("posts_dump")),
    )


def repeated_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate accounts in the users dump, which would be overweighted in training."""
    return find_duplicate_accounts(Export(spark, data_dir).table("users_dump"))


def orphan_askers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find askers missing from the users dump, who would be dropped when joining the two segmentations."""
    export = Export(spark, data_dir)
    return find_orphan_askers(export.table("posts_dump"), export.table("users_dump"))


def vector_validation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine vectors that would break or silently distort training, and report the rejection reasons."""
    points = Export(spark, data_dir).table("user_points")
    return validate_points(
        points, POINT_WIDTH, output or new_temp_path(spark, "screened-points")
    ).drop("features")


def _union_dumps(users: DataFrame, posts: DataFrame) -> DataFrame:
    return users.select(lit("users").alias("dump"), "*").union(
        posts.select(lit("posts"), "*")
    )
