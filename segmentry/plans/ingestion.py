"""Parse raw lines into typed rows and load them into tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from segmentry.functions.tags import LANGUAGES
from segmentry.functions.vectors import unpack_vector
from segmentry.jobs.incremental import CurrentProfiles, CurrentUsers
from segmentry.jobs.loading import load_posts, load_questions, load_users
from segmentry.operators.attributes import extract_attributes
from segmentry.operators.posts import has_question_type
from segmentry.operators.users import (
    COUNTERS,
    DATES,
    VOTING,
    feature_columns,
    select_features,
    user_features,
    parse_user_lines,
)
from segmentry.sources.tables import Export
from segmentry.workspace import new_temp_path


def dump_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the raw ID, type, owner and tags from every line of the posts dump."""
    lines = Export(spark, data_dir).table("posts_dump")
    extracted = extract_attributes(
        lines, post_id="Id", post_type="PostTypeId", user_id="OwnerUserId", tags="Tags"
    )
    return extracted.drop("raw_line")


def valid_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines of the posts dump that have an owner. This excludes XML prologs, root tags and blank lines."""
    return dump_attributes(spark, data_dir).filter("user_id != ''")


def question_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the posts that have an owner and a question post type."""
    return valid_rows(spark, data_dir).filter(has_question_type())


def numeric_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the four counters of every user line. Missing or empty values become 0, and invalid values NULL."""
    users = parse_user_lines(
        Export(spark, data_dir).table("users_dump"), select_features(COUNTERS)
    )
    return users.select("line_no", "user_id", *feature_columns(COUNTERS))


def feature_mask(spark: SparkSession, data_dir: str, mask: str = VOTING) -> DataFrame:
    """Return the features selected by ``mask``, dropping user lines where any of them is invalid."""
    return user_features(
        Export(spark, data_dir).table("users_dump"), mask, on_error="drop"
    )


def date_age_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's account age and time since last access, in days."""
    return feature_mask(spark, data_dir, DATES)


def users_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the six activity features of every user line, dropping lines with an invalid value."""
    lines = Export(spark, data_dir).table("users_dump")
    return load_users(lines, output or new_temp_path(spark, "users"), on_error="drop")


def questions_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write every question with one flag per language."""
    return load_questions(
        Export(spark, data_dir).table("posts_dump"),
        output or new_temp_path(spark, "questions"),
    )


def posts_table_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all posts to a typed table partitioned by year, so later runs skip parsing. Returns its narrow columns."""
    posts = load_posts(
        Export(spark, data_dir).table("posts_dump"),
        output or new_temp_path(spark, "posts"),
    )
    return posts.drop("line_no", "tags", "body", "year")


def users_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load one row of counters per account from the dump, then upsert each feed batch in order."""
    export = Export(spark, data_dir)
    users = CurrentUsers(spark, output or new_temp_path(spark, "current-users"))
    users.build(export.table("users_dump"))
    users.update(export.table("users_feed"))
    return users.read().select("user_id", *feature_columns(users.mask), "feed_no")


def tag_profile_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update language profiles as the feed adds posts or changes their tags, type or owner."""
    export = Export(spark, data_dir)
    profiles = CurrentProfiles(
        spark, output or new_temp_path(spark, "current-profiles")
    )
    profiles.build(export.table("posts_dump"))
    profiles.update(export.table("posts_feed"))
    return profiles.read().select(
        "user_id", "n_questions", *unpack_vector("features", LANGUAGES)
    )
