"""Tag usage statistics for choosing a vocabulary. Each function takes questions and ignores the empty tag."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    desc,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    lpad,
    posexplode,
    sort_array,
)

from segmentry.bounded import create_small_df
from segmentry.functions.tags import tag_set
from segmentry.operators.posts import explode_question_tags
from segmentry.operators.skew import skew_join
from segmentry.workspace import checkpoint

ALL_TIME = "all"
# 2 ** 13 HyperLogLog registers give a standard error of about 1%. Sketches of rare tags stay small and nearly exact.
SKETCH_BITS = 13


def asker_tag_counts(df: DataFrame) -> DataFrame:
    """Count questions per ``user_id`` and ``tag``, as column ``n``."""
    return (
        explode_question_tags(df, "user_id")
        .groupBy("user_id", "tag")
        .agg(count("*").alias("n"))
    )


def top_tags_by_askers(df: DataFrame, limit: int) -> DataFrame:
    """Return the top ``limit`` tags by ``n_askers``, with ``tag_name``, 0-based ``slot`` and ``n_questions``."""
    tags = (
        asker_tag_counts(df)
        .groupBy("tag")
        .agg(count("*").alias("n_askers"), F.sum("n").alias("n_questions"))
    )
    top_tags = tags.orderBy(desc("n_askers"), "tag").limit(limit).collect()
    rows = [
        (tag, slot, n_askers, n_questions)
        for slot, (tag, n_askers, n_questions) in enumerate(top_tags)
    ]
    return create_small_df(
        df.sparkSession,
        rows,
        "tag_name string, slot int, n_askers bigint, n_questions bigint",
    )


def cooccurring_tags(df: DataFrame) -> DataFrame:
    """Return each pair of co-occurring tags with its question count ``n_both`` and ``jaccard`` similarity.

    Questions are pre-aggregated by tag set, and each set is exploded into only the pairs that appear in the
    result. This avoids a self-join, in which the most popular tags would be hot keys.
    """
    tag_sets = checkpoint(
        df.groupBy(sort_array(tag_set("tags")).alias("tags")).agg(count("*").alias("n"))
    )
    totals = checkpoint(
        tag_sets.select(explode("tags").alias("tag"), "n").groupBy("tag").sum("n")
    )
    pairs = (
        tag_sets.select("n", "tags", posexplode("tags").alias("place", "tag_b"))
        .select("n", explode(F.slice("tags", 1, col("place"))).alias("tag_a"), "tag_b")
        .groupBy("tag_a", "tag_b")
        .agg(F.sum("n").alias("n_both"))
    )
    for side in "ab":
        pairs = skew_join(
            pairs, totals.toDF(f"tag_{side}", f"n_{side}"), f"tag_{side}", "inner"
        )
    return pairs.selectExpr(
        "tag_a", "tag_b", "n_both", "n_both / (n_a + n_b - n_both) AS jaccard"
    )


def estimate_distinct_askers(df: DataFrame) -> DataFrame:
    """Compute exact ``n_questions`` and approximate ``n_askers`` per ``tag`` and ``period``.

    Requires a nullable ``year`` column. The yearly sketches are merged for the all-time row, so each question
    is sketched only once.
    """
    yearly = (
        explode_question_tags(df, "user_id", "year")
        .groupBy("tag", "year")
        .agg(
            count("*").alias("n"),
            hll_sketch_agg("user_id", SKETCH_BITS).alias("askers"),
        )
    )
    periods = array_compact(
        array(lit(ALL_TIME), lpad(col("year").cast("string"), 4, "0"))
    )
    return (
        yearly.withColumn("period", explode(periods))
        .groupBy("tag", "period")
        .agg(
            F.sum("n").alias("n_questions"),
            hll_sketch_estimate(hll_union_agg("askers")).alias("n_askers"),
        )
    )
