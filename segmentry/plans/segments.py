"""Reports for interpreting the standard activity and language segments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from segmentry.bounded import create_small_df
from segmentry.clustering.labelling import assign_clusters
from segmentry.clustering.rules import apply_rules, learn_rules
from segmentry.functions.chance import DEFAULT_SEED
from segmentry.functions.tags import LANGUAGES
from segmentry.operators import segments
from segmentry.operators.posts import (
    explode_question_tags,
    questions,
    questions_with_year,
)
from segmentry.operators.profiles import tag_profiles
from segmentry.operators.users import feature_columns, select_features
from segmentry.plans.inputs import (
    ACTIVITY_K,
    ACTIVITY_MASK,
    ActivityDataset,
    language_centroids,
)
from segmentry.sources.tables import Export
from segmentry.workspace import checkpoint, new_temp_path


def segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each activity segment in unscaled units to help analysts name it."""
    return segments.summarize_clusters(
        ActivityDataset(Export(spark, data_dir)).segments(), ACTIVITY_MASK
    )


def segment_exemplars(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Return the most representative users in each activity segment."""
    assignments = ActivityDataset(
        Export(spark, data_dir), display_name="DisplayName"
    ).segments()
    exemplars = segments.select_exemplars(assignments, count)
    return exemplars.select(
        "cluster", "rank", "line_no", "user_id", "display_name", "distance"
    )


def segment_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users who are unusually far from their activity segment's centroid."""
    outliers = segments.find_outliers(
        ActivityDataset(Export(spark, data_dir)).segments()
    )
    return outliers.select("line_no", "user_id", "cluster", "distance", "radius")


def segment_sample(
    spark: SparkSession, data_dir: str, count: int = 50, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return a stratified sample of users, equally sized per activity segment, for manual review or interviews."""
    sample = segments.stratified_sample(
        ActivityDataset(Export(spark, data_dir)).segments(), count, seed
    )
    return sample.select("cluster", "draw", "line_no", "user_id", "weight")


def segment_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the activity segment distribution and time since last access for each sign-up year."""
    activity = ActivityDataset(
        Export(spark, data_dir), created="CreationDate", last_access="LastAccessDate"
    )
    return segments.cohort_distribution(activity.segments())


def segment_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate users by activity segment and language segment."""
    export = Export(spark, data_dir)
    askers = assign_clusters(
        tag_profiles(questions(export.table("posts_dump"))), language_centroids(export)
    )
    return segments.crosstab(ActivityDataset(export, owner="Id").segments(), askers)


def segment_top_tags(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Return the top tags for each language segment, excluding the tags in ``LANGUAGES``."""
    export = Export(spark, data_dir)
    question_tags = checkpoint(
        questions(export.table("posts_dump")).select("user_id", "tags")
    )
    askers = checkpoint(
        assign_clusters(tag_profiles(question_tags), language_centroids(export)).select(
            "user_id", "cluster"
        )
    )
    other_tags = (
        explode_question_tags(question_tags, "user_id")
        .filter(~col("tag").isin(*LANGUAGES))
        .distinct()
    )
    return segments.top_tags(askers, other_tags, count).select(
        "cluster", "rank", "tag", "n_askers", "lift"
    )


def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count account migrations between activity segments, from the dump to each account's latest feed record."""
    export = Export(spark, data_dir)
    activity = ActivityDataset(export)
    return segments.count_cluster_migrations(
        activity.segments(), activity.model().score(export.table("users_feed"))
    )


def language_segment_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report year-over-year transitions between language segments, including entries and exits."""
    export = Export(spark, data_dir)
    dated_questions = questions_with_year(export.table("posts_dump")).filter(
        col("year").isNotNull()
    )
    return segments.yearly_transitions(
        assign_clusters(
            tag_profiles(dated_questions, by=["user_id", "year"]),
            language_centroids(export),
        )
    )


def segment_rules(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Learn, save and apply a small set of threshold rules that predict activity segments from the raw counters."""
    assignments = ActivityDataset(Export(spark, data_dir)).segments()
    columns = feature_columns(ACTIVITY_MASK)
    feature_names = [feature.attribute for feature in select_features(ACTIVITY_MASK)]
    rules = learn_rules(assignments, columns, ACTIVITY_K)
    rows = [
        (
            rule.text(feature_names),
            rule.predicted,
            int(rule.counts.sum()),
            int(rule.counts.max()),
        )
        for rule in rules
    ]
    rules_df = create_small_df(
        spark, rows, "rule string, predicted int, n bigint, n_correct bigint"
    )
    rules_df.write.parquet(output or new_temp_path(spark, "rules"))
    return apply_rules(assignments, rules, columns, feature_names).select(
        "line_no", "cluster", "rule", "predicted"
    )
