"""Data quality checks for dump records that a run would drop, double-count or fail on."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    col,
    count,
    count_if,
    inline,
    isnull,
    length,
    lit,
    sha2,
    struct,
    unhex,
    when,
)

from segmentry.functions.values import empty_to_null, is_non_empty
from segmentry.operators.attributes import (
    explode_attributes,
    extract_attributes,
    has_attributes,
)
from segmentry.operators.posts import has_question_type, questions
from segmentry.operators.users import (
    FEATURES,
    Feature,
    all_features_valid,
    parse_features,
)


def audit_users(lines: DataFrame) -> DataFrame:
    """Count the lines of a users dump by ``verdict``: either ``kept`` or the reason they are dropped."""
    return _count_by_verdict(
        parse_features(lines, FEATURES), all_features_valid(FEATURES), "bad_value"
    )


def audit_posts(lines: DataFrame) -> DataFrame:
    """Count the lines of a posts dump by ``verdict``: either ``kept`` or the reason they are dropped."""
    parsed = extract_attributes(lines, user_id="OwnerUserId", post_type="PostTypeId")
    return _count_by_verdict(parsed, has_question_type(), "not_question")


def profile_attributes(lines: DataFrame) -> DataFrame:
    """Count the lines where each ``attribute`` is present, repeated or empty, and report its maximum value length."""
    return (
        explode_attributes(lines.select("raw_line"))
        .groupBy("attribute")
        .agg(
            count("*").alias("n_lines"),
            count_if("repeated").alias("n_repeated"),
            count_if(col("value") == "").alias("n_empty"),
            F.max(length("value")).alias("max_chars"),
        )
    )


def find_bad_values(
    users: DataFrame, features: Sequence[Feature] = FEATURES
) -> DataFrame:
    """Return one row per parsed user line and invalid ``attribute``, with the ``raw_value`` and ``reason``."""
    violations = [
        when(
            isnull(feature.column),
            struct(
                lit(feature.attribute).alias("attribute"),
                col(feature.text_column).alias("raw_value"),
                lit("bad_date" if feature.is_date else "bad_number").alias("reason"),
            ),
        )
        for feature in features
    ]
    bad_values = users.filter(~all_features_valid(features)).select(
        "line_no", "user_id", inline(array_compact(array(*violations)))
    )
    return bad_values.select("line_no", "attribute", "user_id", "raw_value", "reason")


def find_duplicate_accounts(lines: DataFrame) -> DataFrame:
    """Find accounts that appear on multiple lines, with their counts of lines, distinct lines and distinct Ids.

    Identical lines have the same Id, so the counts roll up, with partial aggregation before each shuffle.
    """
    users = extract_attributes(lines, user_id="AccountId", id="Id").filter(
        col("user_id") != ""
    )
    line_range = [
        F.min("first_line_no").alias("first_line_no"),
        F.max("last_line_no").alias("last_line_no"),
    ]
    per_version = users.groupBy(
        "user_id", empty_to_null(col("id")).alias("id"), _line_digest()
    ).agg(
        count("*").alias("n_lines"),
        F.min("line_no").alias("first_line_no"),
        F.max("line_no").alias("last_line_no"),
    )
    per_id = per_version.groupBy("user_id", "id").agg(
        F.sum("n_lines").alias("n_lines"), count("*").alias("n_versions"), *line_range
    )
    per_account = per_id.groupBy("user_id").agg(
        F.sum("n_lines").alias("n_lines"),
        F.sum("n_versions").alias("n_versions"),
        count("id").alias("n_ids"),
        *line_range,
    )
    return per_account.filter(col("n_lines") > 1)


def find_orphan_askers(posts_dump: DataFrame, users_dump: DataFrame) -> DataFrame:
    """Find question owners with no matching user Id (``reason`` is ``no_user``) or no AccountId (``no_account``)."""
    askers = (
        questions(posts_dump).groupBy("user_id").agg(count("*").alias("n_questions"))
    )
    known_users = (
        extract_attributes(users_dump, user_id="Id", account="AccountId")
        .groupBy("user_id")
        .agg(bool_or(is_non_empty(col("account"))).alias("has_account"))
    )
    reason = when(isnull("has_account"), "no_user").otherwise("no_account")
    orphans = askers.join(known_users, "user_id", "left").filter(
        "has_account IS NOT TRUE"
    )
    return orphans.select("user_id", "n_questions", reason.alias("reason"))


def _line_digest() -> Column:
    """Hash ``raw_line`` so that shuffles move a 32-byte digest instead of up to tens of kilobytes of text."""
    return unhex(sha2("raw_line", 256))


def _count_by_verdict(
    parsed: DataFrame, is_valid: Column, invalid_verdict: str
) -> DataFrame:
    verdict = (
        when(
            is_non_empty(col("user_id")),
            when(is_valid, "kept").otherwise(invalid_verdict),
        )
        .when(has_attributes(), "no_key")
        .when(col("raw_line").rlike(r"[^ \t]"), "no_attributes")
        .otherwise("blank")
    )
    distinct_lines = parsed.groupBy(verdict.alias("verdict"), _line_digest()).agg(
        count("*").alias("n"), F.min("line_no").alias("line_no")
    )
    return distinct_lines.groupBy("verdict").agg(
        F.sum("n").alias("n_lines"),
        count("*").alias("n_distinct"),
        F.min("line_no").alias("first_line_no"),
    )
