"""Reports on points with a ``cluster`` assignment. Cluster sizes may be heavily skewed."""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    desc,
    expr,
    greatest,
    inline,
    lag,
    lead,
    lit,
    max_by,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)

from segmentry.bounded import collect_with_limit, nested_literal
from segmentry.functions.chance import DEFAULT_SEED
from segmentry.functions.values import days_before
from segmentry.operators.ranks import value_distribution, median
from segmentry.operators.skew import skew_join, top_per_group
from segmentry.operators.users import AS_OF, cohort, unpivot_features
from segmentry.operators.versions import FEED_VERSION

NO_SEGMENT = -1


def summarize_clusters(labelled_df: DataFrame, mask: str) -> DataFrame:
    """Compute the range, mean, exact median and share of total per ``cluster`` and ``feature``, in original units."""
    summary = (
        value_distribution(
            unpivot_features(labelled_df, mask, "cluster"), ["cluster", "feature"]
        )
        .groupBy("cluster", "feature")
        .agg(
            F.sum("n").alias("n"),
            F.min("value").alias("min_value"),
            expr("sum(n * value) / sum(n)").alias("mean_value"),
            median().alias("median_value"),
            F.max("value").alias("max_value"),
            expr("sum(n * value)").alias("amount"),
        )
    )
    return summary.withColumn(
        "share_of_total", _share_of_group("amount", "feature")
    ).drop("amount")


def select_exemplars(labelled_df: DataFrame, limit: int) -> DataFrame:
    """Return the ``limit`` points in each cluster nearest to its centroid, with their ``rank``."""
    return top_per_group(labelled_df, ["cluster"], ["distance", "line_no"], limit)


def find_outliers(labelled_df: DataFrame, radius_multiplier: float = 3.0) -> DataFrame:
    """Return points farther from their centroid than ``radius_multiplier`` times the cluster's RMS ``radius``."""
    radius = _cluster_aggregate_lookup(labelled_df, sqrt(avg(col("distance") ** 2)))
    return labelled_df.withColumn("radius", radius).filter(
        col("distance") > radius_multiplier * col("radius")
    )


def stratified_sample(
    labelled_df: DataFrame, limit: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample up to ``limit`` random points per cluster, numbered by ``draw``, with their sampling ``weight``."""
    cluster_size = _cluster_aggregate_lookup(labelled_df, count("*"))
    hashed = labelled_df.withColumn("ticket", xxhash64(lit(seed), "line_no"))
    sampled = top_per_group(
        hashed, ["cluster"], ["ticket", "line_no"], limit
    ).withColumnRenamed("rank", "draw")
    return sampled.withColumn("weight", greatest(cluster_size / limit, lit(1.0))).drop(
        "ticket"
    )


def cohort_distribution(labelled_df: DataFrame, as_of: date = AS_OF) -> DataFrame:
    """Compute the cluster distribution per sign-up year. Requires string columns ``created`` and ``last_access``."""
    counts = labelled_df.groupBy(cohort(col("created")).alias("cohort"), "cluster").agg(
        count("*").alias("n"),
        avg(days_before(as_of, col("last_access"))).alias("mean_idle_days"),
    )
    return counts.select(
        "cohort",
        "cluster",
        "n",
        _share_of_group("n", "cohort").alias("share"),
        "mean_idle_days",
    )


def crosstab(users: DataFrame, askers: DataFrame) -> DataFrame:
    """Cross-tabulate activity and language clusters. ``users`` needs the join key ``owner``, the Id they post under."""
    activity = users.groupBy("owner", col("cluster").alias("activity_cluster")).agg(
        count("*").alias("n")
    )
    language = askers.select(
        col("user_id").alias("owner"), col("cluster").alias("language_cluster")
    )
    counts = (
        activity.join(language, "owner", "left")
        .fillna({"language_cluster": NO_SEGMENT})
        .groupBy("activity_cluster", "language_cluster")
        .agg(F.sum("n").alias("n"))
    )
    return counts.withColumn("share", _share_of_group("n", "activity_cluster"))


def top_tags(askers: DataFrame, asker_tags: DataFrame, limit: int) -> DataFrame:
    """Return each cluster's top ``limit`` tags by number of askers, with their ``lift`` relative to all askers.

    ``asker_tags`` has one row per ``user_id`` and ``tag``.
    """
    share_of_askers = _cluster_aggregate_lookup(
        askers, count("*") / lit(askers.count())
    )
    tag_counts = (
        skew_join(asker_tags, askers.select("user_id", "cluster"), "user_id", "inner")
        .groupBy("cluster", "tag")
        .agg(count("*").alias("n_askers"))
        .withColumn("lift", _share_of_group("n_askers", "tag") / share_of_askers)
    )
    return top_per_group(tag_counts, ["cluster"], [desc("n_askers"), "tag"], limit)


def count_cluster_migrations(dump_df: DataFrame, feed_df: DataFrame) -> DataFrame:
    """Count accounts by their cluster in the dump and their cluster in their latest feed message."""
    before = dump_df.groupBy("user_id").agg(
        max_by("cluster", "line_no").alias("before")
    )
    after = feed_df.groupBy("user_id").agg(
        max_by("cluster", struct(*FEED_VERSION)).alias("after")
    )
    migrations = before.join(after, "user_id", "full").select(
        coalesce("before", lit(NO_SEGMENT)).alias("from_cluster"),
        coalesce("after", "before").alias("to_cluster"),
    )
    return migrations.groupBy("from_cluster", "to_cluster").agg(
        count("*").alias("n_accounts")
    )


def yearly_transitions(labelled_df: DataFrame) -> DataFrame:
    """Count askers' year-over-year cluster transitions, including entries and exits.

    Expects one label per ``user_id`` and ``year``. Years with no labels are omitted.
    """
    user_window = Window.partitionBy("user_id").orderBy("year")
    year = col("year")
    no_segment = lit(NO_SEGMENT)
    asked_last_year = lag("year").over(user_window) == year - 1
    history = labelled_df.select(
        "year",
        "cluster",
        when(asked_last_year, lag("cluster").over(user_window))
        .otherwise(no_segment)
        .alias("before"),
        lead("year").over(user_window).eqNullSafe(year + 1).alias("stays"),
    )

    def build_transition(
        transition_year: Column, source: Column, target: Column
    ) -> Column:
        return struct(
            transition_year.alias("year"),
            source.alias("from_cluster"),
            target.alias("to_cluster"),
        )

    incoming_transition = build_transition(year, col("before"), col("cluster"))
    exit_transition = when(
        ~col("stays"), build_transition(year + 1, col("cluster"), no_segment)
    )
    transitions = history.select(
        inline(array(incoming_transition, exit_transition))
    ).dropna()
    counts = transitions.groupBy("year", "from_cluster", "to_cluster").agg(
        count("*").alias("n_owners")
    )
    year_has_askers = F.max("to_cluster").over(Window.partitionBy("year")) > NO_SEGMENT
    return (
        counts.withColumn("anyone_asked", year_has_askers)
        .filter("anyone_asked")
        .drop("anyone_asked")
    )


def _share_of_group(value_col: str, group_col: str) -> Column:
    """Return a row's share of its group total. Intended for groups with at most one row per cluster."""
    return try_divide(
        col(value_col), F.sum(value_col).over(Window.partitionBy(group_col))
    )


def _cluster_aggregate_lookup(labelled_df: DataFrame, agg_expr: Column) -> Column:
    """Eagerly compute an aggregate per cluster and return an expression that looks it up by ``cluster``."""
    value_by_cluster = dict(
        collect_with_limit(labelled_df.groupBy("cluster").agg(agg_expr), "clusters")
    )
    values = [
        value_by_cluster.get(cluster, math.nan)
        for cluster in range(max(value_by_cluster, default=0) + 1)
    ]
    return nested_literal(values, "array<double>")[col("cluster")]
