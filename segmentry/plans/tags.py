"""Plans for extracting tags, building tag profiles and modelling user interests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, posexplode

from segmentry.clustering.convergence import GainRule
from segmentry.clustering.cosine import COSINE_STOP, cluster_by_cosine
from segmentry.clustering.topics import TOPIC_STOP, fit_topics
from segmentry.functions.tags import LANGUAGES
from segmentry.functions.vectors import numbered_column_names, shares, unpack_vector
from segmentry.jobs.loading import derive_vocabulary
from segmentry.operators.legacy_profiles import folded_profiles
from segmentry.operators.posts import (
    question_flags,
    questions,
    questions_with_year,
    explode_tags,
)
from segmentry.operators.profiles import sparse_profiles, tag_profiles
from segmentry.operators.tag_stats import (
    asker_tag_counts,
    cooccurring_tags,
    estimate_distinct_askers,
)
from segmentry.sources.tables import Export
from segmentry.workspace import new_temp_path

TAGS_PER_TOPIC_NAME = 5


def tag_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each post's escaped tag list into one row per tag."""
    return explode_tags(_read_posts(spark, data_dir)).select(
        "line_no", "pos", "post_id", "tag"
    )


def tag_multi_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multi-hot encode each question's tags over the three languages."""
    return question_flags(_read_posts(spark, data_dir)).select(
        "line_no", "user_id", *unpack_vector("flags", LANGUAGES)
    )


def percent_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each question's three language flags to percentages."""
    normalized = question_flags(_read_posts(spark, data_dir)).withColumn(
        "split", shares("flags", len(LANGUAGES))
    )
    return normalized.select("line_no", "user_id", *unpack_vector("split", LANGUAGES))


def tag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage distribution of each asker's questions across the three languages."""
    profiles = tag_profiles(questions(_read_posts(spark, data_dir)))
    return profiles.select(
        "user_id", "n_questions", *unpack_vector("features", LANGUAGES)
    )


def tag_profile_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the legacy order-dependent language profile alongside the order-independent one."""
    legacy_profiles = folded_profiles(question_flags(_read_posts(spark, data_dir)))
    combined_profiles = legacy_profiles.withColumn(
        "order_free", shares("counts", len(LANGUAGES))
    )
    legacy_columns = unpack_vector(
        "features", numbered_column_names("f", len(LANGUAGES))
    )
    return combined_profiles.select(
        "user_id",
        "n_questions",
        *legacy_columns,
        *unpack_vector("order_free", LANGUAGES),
    )


def wide_tag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build sparse percentage profiles over the export's tag vocabulary."""
    return sparse_profiles(
        questions(_read_posts(spark, data_dir)),
        Export(spark, data_dir).table("tag_vocabulary"),
    )


def top_tags_vocabulary(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build and save a profile vocabulary of the top 100 tags by asker count."""
    return derive_vocabulary(
        _read_posts(spark, data_dir), output or new_temp_path(spark, "vocabulary")
    )


def tag_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find co-occurring tags to help decide which should share a profile dimension."""
    return cooccurring_tags(questions(_read_posts(spark, data_dir)))


def approx_tag_askers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate distinct count of askers for each tag, per year and overall."""
    return estimate_distinct_askers(questions_with_year(_read_posts(spark, data_dir)))


def tag_cosine_clustering(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    k: int = 12,
    stop: GainRule = COSINE_STOP,
) -> DataFrame:
    """Segment askers by cosine similarity over all tags, and save each cluster's tag weights."""
    clusters = cluster_by_cosine(
        asker_tag_counts(questions(_read_posts(spark, data_dir))), k, stop
    )
    clusters.outcome.added_to(clusters.tag_weights).write.parquet(
        output or new_temp_path(spark, "tag-weights")
    )
    return clusters.members


def tag_topic_profiles(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    k: int = 12,
    stop: GainRule = TOPIC_STOP,
) -> DataFrame:
    """Fit and save a topic model, name topics by their top tags, and return each asker's ``share`` per topic."""
    topics = fit_topics(questions(_read_posts(spark, data_dir)), k, stop)
    topics.outcome.added_to(topics.tag_weights).write.parquet(
        output or new_temp_path(spark, "topics")
    )
    top_tags = topics.leading_tags(TAGS_PER_TOPIC_NAME)
    topic_names = lit([", ".join(top_tags.get(topic, [])) for topic in range(k)])
    topic_shares = topics.mixes.select(
        "user_id", "n_questions", posexplode("mix").alias("topic", "share")
    )
    return topic_shares.withColumn("topic_tags", topic_names[col("topic")])


def _read_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return Export(spark, data_dir).table("posts_dump")
