"""Per-user tag profiles, built by aggregating questions over a tag vocabulary."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    col,
    count,
    count_if,
    explode,
    inline,
    lead,
    lit,
    struct,
)

from segmentry.bounded import nested_literal
from segmentry.functions.masks import apply_mask
from segmentry.functions.tags import LANGUAGES
from segmentry.functions.vectors import shares
from segmentry.operators.skew import skew_join

ASKER_KEYS = ("user_id",)


def tag_counts(
    questions: DataFrame,
    vocabulary: Sequence[str] = LANGUAGES,
    by: Sequence[str] = ASKER_KEYS,
) -> DataFrame:
    """Count each user's questions in total (``n_questions``) and per vocabulary tag (the ``counts`` vector).

    Partial aggregation before the shuffle prevents skew from high-volume users. Also supports streaming DataFrames.
    """
    counts = array(*[count_if(array_contains("tags", tag)) for tag in vocabulary])
    return questions.groupBy(*by).agg(
        count("*").alias("n_questions"), counts.cast("array<double>").alias("counts")
    )


def tag_profiles(
    questions: DataFrame,
    vocabulary: Sequence[str] = LANGUAGES,
    by: Sequence[str] = ASKER_KEYS,
) -> DataFrame:
    """Return ``tag_counts`` plus ``features``: the counts normalized to percentages, or all zeros if they sum to 0."""
    return tag_counts(questions, vocabulary, by).withColumn(
        "features", shares("counts", len(vocabulary))
    )


def profiles_by_mask(
    user_counts: DataFrame, masks: Sequence[str], vocabulary: Sequence[str] = LANGUAGES
) -> DataFrame:
    """Expand ``tag_counts`` output to one row per user and ``mask``, with ``features`` over the selected tags."""
    mask_structs = [
        struct(
            lit(mask).alias("mask"),
            array(
                *[
                    col("counts")[idx]
                    for idx in apply_mask(mask, range(len(vocabulary)))
                ]
            ).alias("features"),
        )
        for mask in masks
    ]
    return user_counts.select("*", inline(array(*mask_structs))).withColumn(
        "features", shares("features")
    )


def cumulative_profiles(
    yearly_counts: DataFrame, years: Sequence[int], num_features: int = len(LANGUAGES)
) -> DataFrame:
    """Return the cumulative profiles (``features``) as of the end of each ``year``, with their user counts ``n``.

    ``yearly_counts`` holds ``tag_counts`` per user and year. A profile is valid until the user's next question, so
    users are counted per profile and validity interval before the intervals are exploded over ``years``.
    """
    user_window = Window.partitionBy("user_id").orderBy("year")
    cumulative_counts = yearly_counts.select(
        col("year").alias("since"),
        lead("year").over(user_window).alias("until"),
        array(
            *[
                F.sum(col("counts")[idx]).over(user_window)
                for idx in range(num_features)
            ]
        ).alias("counts"),
    )
    return (
        cumulative_counts.groupBy(
            "since", "until", shares("counts", num_features).alias("features")
        )
        .agg(count("*").alias("n"))
        .withColumn("year", explode(nested_literal(years, "array<int>")))
        .filter("year >= since AND (until IS NULL OR year < until)")
        .select("year", "features", "n")
    )


def sparse_profiles(questions: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Return one row per user and vocabulary tag used, with ``n_questions`` and its ``percent`` of the user's total."""
    user_tags = questions.select(
        "user_id", explode(array_distinct("tags")).alias("tag_name")
    )
    counts = (
        skew_join(user_tags, vocabulary, "tag_name", "inner")
        .groupBy("user_id", "tag_name", "slot")
        .agg(count("*").alias("n_questions"))
    )
    total = F.sum("n_questions").over(Window.partitionBy("user_id"))
    return counts.withColumn("percent", col("n_questions") / total * 100)
