"""Jobs that load raw input into tables and quarantine invalid records.

Every job fails if its output already exists, and returns its main result as read back from storage.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    format_string,
    raise_error,
    when,
    year,
)

from segmentry.functions.tags import LANGUAGES
from segmentry.operators.points import rejected_points, valid_points
from segmentry.operators.posts import (
    question_table,
    questions,
    superseded_lines,
    typed_posts,
    with_post_id,
)
from segmentry.operators.quality import find_bad_values
from segmentry.operators.skew import fits_broadcast
from segmentry.operators.tag_stats import top_tags_by_askers
from segmentry.operators.users import (
    ALL_FEATURES,
    AS_OF,
    FEATURES,
    OnError,
    all_features_valid,
    fail_on_bad_value,
    user_features,
    parse_user_lines,
)
from segmentry.sources.files import fail_if_exists
from segmentry.sources.layouts import TextLayout
from segmentry.workspace import checkpoint, run_concurrently


def store(df: DataFrame, path: str, partition_columns: Sequence[str] = ()) -> DataFrame:
    """Write a new Parquet table and read it back.

    The read uses an explicit schema, because Spark would infer a numeric type for a partition such as ``mask=011001``.
    """
    df.write.partitionBy(*partition_columns).parquet(path)
    return (
        df.sparkSession.read.schema(df.schema)
        .parquet(path)
        .select([f"`{column}`" for column in df.columns])
    )


def load_users(
    lines: DataFrame,
    path: str,
    mask: str = ALL_FEATURES,
    as_of: date = AS_OF,
    on_error: OnError = "fail",
) -> DataFrame:
    """Write the unscaled features of every user line."""
    return store(user_features(lines, mask, as_of=as_of, on_error=on_error), path)


def load_questions(
    lines: DataFrame, path: str, vocabulary: Sequence[str] = LANGUAGES
) -> DataFrame:
    """Write every question, with a 0/1 indicator column per vocabulary tag."""
    return store(question_table(lines, vocabulary), path)


def load_posts(lines: DataFrame, output_dir: str) -> DataFrame:
    """Write the latest version of every post to ``<output_dir>/posts``, partitioned by ``year``.

    Posts without a date go to the NULL partition, and lines without an integer Id go to ``<output_dir>/quarantine``.
    Deduplication uses only the IDs, so post bodies are parsed once and never pass through an aggregation.
    """
    fail_if_exists(
        lines.sparkSession, f"{output_dir}/posts", f"{output_dir}/quarantine"
    )
    superseded = checkpoint(superseded_lines(lines))
    latest = lines.join(
        broadcast(superseded) if fits_broadcast(superseded) else superseded,
        "line_no",
        "left_anti",
    )
    posts = (
        typed_posts(latest)
        .filter("post_id IS NOT NULL")
        .drop("raw_line")
        .withColumn("year", year("created_on"))
    )
    invalid = with_post_id(lines).filter("post_id IS NULL").select(lines.columns)
    writes = [
        lambda: store(posts, f"{output_dir}/posts", ["year"]),
        lambda: store(invalid, f"{output_dir}/quarantine"),
    ]
    return run_concurrently(lines.sparkSession, writes)[0]


def validate_users(
    lines: DataFrame, output_dir: str, strict: bool = False
) -> DataFrame:
    """Sort user lines, unchanged, into ``<folder>/status=clean`` and ``<folder>/status=quarantine``, in one scan.

    Returns the bad values. With ``strict``, the first one fails the job instead, naming its attribute.
    """
    users = (
        fail_on_bad_value(parse_user_lines(lines), FEATURES)
        if strict
        else parse_user_lines(lines)
    )
    status = when(all_features_valid(FEATURES), "clean").otherwise("quarantine")
    lines_with_status = store(
        users.select(*lines.columns, status.alias("status")), output_dir, ["status"]
    )
    return find_bad_values(
        parse_user_lines(lines_with_status.filter(col("status") == "quarantine"))
    )


def validate_points(df: DataFrame, width: int, output_dir: str) -> DataFrame:
    """Split vectors into ``<output_dir>/clean`` and ``<output_dir>/quarantine``. Returns the rejects with reasons."""
    fail_if_exists(df.sparkSession, f"{output_dir}/clean", f"{output_dir}/quarantine")
    writes = [
        lambda: store(rejected_points(df, width), f"{output_dir}/quarantine"),
        lambda: store(valid_points(df, width), f"{output_dir}/clean"),
    ]
    return run_concurrently(df.sparkSession, writes)[0]


def derive_vocabulary(lines: DataFrame, path: str, size: int = 100) -> DataFrame:
    """Write the tags with the most askers as a new ``tag_vocabulary``. Returns them with their counts."""
    tags = top_tags_by_askers(questions(lines), size)
    store(tags.select("tag_name", "slot"), path)
    return tags


def import_text_models(spark: SparkSession, base: str, path: str) -> DataFrame:
    """Convert a text layout to one table of assignments with their ``centroid``, partitioned by mask and k."""
    layout = TextLayout(spark, base)
    # The centroids have just been collected under a limit, so they are small enough to broadcast.
    joined = layout.read_assignments().join(
        broadcast(layout.read_centroids()), ["mask", "k", "cluster"], "left"
    )
    error_msg = format_string("model %s/%d has no cluster %d", "mask", "k", "cluster")
    return store(
        joined.withColumn("centroid", coalesce("centroid", raise_error(error_msg))),
        path,
        ["mask", "k"],
    )
