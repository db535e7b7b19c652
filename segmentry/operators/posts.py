"""Parsing of raw post lines into questions, tags and typed posts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    explode,
    length,
    lit,
    posexplode,
    size,
    year,
)

from segmentry.functions.tags import LANGUAGES, multi_hot, tag_list, tag_set
from segmentry.functions.values import empty_to_null, is_non_empty, to_day, to_integer
from segmentry.functions.vectors import unpack_vector
from segmentry.operators.attributes import extract_attributes
from segmentry.workspace import checkpoint

QUESTION_TYPE = "1"


def parse_posts(lines: DataFrame, **extra_attrs: str) -> DataFrame:
    """Add ``user_id`` (the owner), ``post_type``, the ``tags`` array and any ``extra_attrs`` to every line."""
    parsed = extract_attributes(
        lines, user_id="OwnerUserId", post_type="PostTypeId", tags="Tags", **extra_attrs
    )
    return parsed.withColumn("tags", tag_list(col("tags")))


def has_question_type() -> Column:
    """Return whether ``post_type`` is NULL or exactly matches ``QUESTION_TYPE``."""
    return coalesce("post_type", lit(QUESTION_TYPE)) == QUESTION_TYPE


def is_question() -> Column:
    """Return whether a parsed line is a question with an owner."""
    return is_non_empty(col("user_id")) & has_question_type()


def questions(lines: DataFrame, **extra_attrs: str) -> DataFrame:
    """Return one row per question, with ``user_id``, ``tags``, any ``extra_attrs`` and the passthrough columns."""
    return (
        parse_posts(lines, **extra_attrs)
        .filter(is_question())
        .drop("raw_line", "post_type")
    )


def questions_with_year(lines: DataFrame) -> DataFrame:
    """Return questions with their creation ``year``, which is NULL if the date is missing or invalid."""
    return questions(lines, year="CreationDate").withColumn(
        "year", year(to_day(col("year")))
    )


def question_flags(
    lines: DataFrame, vocabulary: Sequence[str] = LANGUAGES, **extra_attrs: str
) -> DataFrame:
    """Return questions with ``tags`` replaced by a multi-hot ``flags`` vector over the vocabulary."""
    return (
        questions(lines, **extra_attrs)
        .withColumn("flags", multi_hot("tags", vocabulary))
        .drop("tags")
    )


def question_table(
    lines: DataFrame, vocabulary: Sequence[str] = LANGUAGES
) -> DataFrame:
    """Return questions with ``post_id``, ``user_id`` and a 0/1 indicator column named after each vocabulary tag."""
    passthrough_columns = [column for column in lines.columns if column != "raw_line"]
    flagged = question_flags(lines, vocabulary, post_id="Id")
    return flagged.select(
        *passthrough_columns, "post_id", "user_id", *unpack_vector("flags", vocabulary)
    )


def explode_tags(lines: DataFrame) -> DataFrame:
    """Explode posts of any type into one row per ``tag`` and position ``pos``, keeping duplicate and empty tags."""
    posts = extract_attributes(lines, post_id="Id", tags="Tags")
    return posts.select(
        "line_no", "post_id", posexplode(tag_list(col("tags"))).alias("pos", "tag")
    )


def explode_question_tags(
    questions_df: DataFrame, *passthrough_columns: str
) -> DataFrame:
    """Return one row per question and distinct non-empty ``tag``."""
    return questions_df.select(
        *passthrough_columns, explode(tag_set("tags")).alias("tag")
    )


def with_post_id(lines: DataFrame) -> DataFrame:
    """Add ``post_id``, which is NULL unless the line's Id is an integer."""
    return extract_attributes(lines, post_id="Id").withColumn(
        "post_id", to_integer(col("post_id"))
    )


def superseded_lines(lines: DataFrame) -> DataFrame:
    """Return the ``line_no`` of all but the latest version of each post. Only ids and line numbers are shuffled."""
    versions = checkpoint(with_post_id(lines).select("post_id", "line_no").dropna())
    latest = versions.groupBy("post_id").agg(F.max("line_no").alias("line_no"))
    return versions.select("line_no").join(latest, "line_no", "left_anti")


def typed_posts(lines: DataFrame) -> DataFrame:
    """Parse posts of any type into typed columns. Missing, empty or invalid values become NULL."""
    integer_attrs = {
        "post_id": "Id",
        "post_type": "PostTypeId",
        "parent_id": "ParentId",
        "score": "Score",
    }
    string_attrs = {"owner_user_id": "OwnerUserId", "title": "Title"}
    parsed = extract_attributes(
        lines,
        **integer_attrs,
        created_on="CreationDate",
        **string_attrs,
        tags="Tags",
        body="Body",
    )
    typed = parsed.withColumns(
        {
            **{column: to_integer(col(column)) for column in integer_attrs},
            **{column: empty_to_null(col(column)) for column in string_attrs},
            "created_on": to_day(col("created_on")),
            "tags": array_distinct(tag_list(col("tags"))),
        }
    )
    return typed.withColumns(
        {"n_tags": size("tags"), "body_chars": coalesce(length("body"), lit(0))}
    )
