"""Spherical k-means (Dhillon and Modha, 2001) over all tags in use.

There is no fixed vocabulary, so asker vectors and centroids have unbounded dimensionality. Both are stored as tables
with one row per tag, and each pass takes two joins and two aggregations. Only one value per cluster is collected.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    bit_xor,
    col,
    count,
    desc,
    expr,
    max_by,
    posexplode,
    sqrt,
    when,
    xxhash64,
)

from segmentry.bounded import create_small_df
from segmentry.clustering.convergence import NOT_STARTED, GainRule, FitOutcome
from segmentry.functions.vectors import double_sql
from segmentry.operators.skew import SkewJoin, skew_join
from segmentry.workspace import checkpoint

# Similarities are summed as integer multiples of 1 / FIXED_POINT_SCALE. Unlike floating-point sums, these do not
# depend on row order, so identical vectors are always assigned to the same cluster.
FIXED_POINT_SCALE = 2.0**60
COSINE_STOP = GainRule(min_gain=2e-3)


@dataclass(frozen=True)
class CosineClusters:
    """The result of a spherical k-means fit."""

    members: DataFrame
    """``user_id``, ``n_tags``, ``cluster`` and the cosine ``similarity`` to the cluster's centroid."""
    tag_weights: DataFrame
    """``cluster``, ``tag`` and ``weight``: the non-zero coordinates of each L2-normalized centroid."""
    outcome: FitOutcome


def cluster_by_cosine(
    tag_counts: DataFrame, k: int, stop_rule: GainRule = COSINE_STOP
) -> CosineClusters:
    """Group askers into ``k`` clusters. ``tag_counts`` has one row per ``user_id`` and ``tag``, with a count ``n``.

    Centroids are initialized from the top k tags by total weight. The gain of a pass is the relative increase in total
    similarity that reassigning every asker to their most similar cluster would give.
    """
    entries = _normalize_counts(checkpoint(tag_counts))
    by_tag = SkewJoin(entries, "tag")
    by_asker = SkewJoin(entries, "user_id", "inner")
    scores = _score_similarities(
        skew_join(entries, _init_directions(entries, k), "tag"), k
    )
    outcome = NOT_STARTED
    while not stop_rule.ends(outcome):
        labels = _assign_clusters(scores, k)
        directions, total_similarity = _update_directions(by_asker.join(labels), k)
        scores = _score_similarities(by_tag.join(directions), k)
        reassigned_similarity = scores.agg(F.sum("best")).first()[0] or 0.0
        outcome = FitOutcome(
            outcome.passes + 1,
            reassigned_similarity <= total_similarity * (1 + stop_rule.min_gain),
        )
    members = labels.join(scores.drop("cluster"), "user_id")
    weights = directions.select(
        "tag", posexplode("direction").alias("cluster", "weight")
    ).filter("weight > 0")
    return CosineClusters(
        members.select(
            "user_id",
            "n_tags",
            "cluster",
            expr("similarities[cluster]").alias("similarity"),
        ),
        weights.select("cluster", "tag", "weight"),
        outcome.reported("cosine clustering"),
    )


def _normalize_counts(tag_counts: DataFrame) -> DataFrame:
    """L2-normalize each asker's counts. Dividing before the square root gives proportional counts identical values."""
    squared_count = col("n") ** 2
    squared_norms = checkpoint(
        tag_counts.groupBy("user_id").agg(F.sum(squared_count).alias("squares"))
    )
    entries = skew_join(tag_counts, squared_norms, "user_id", "inner")
    return checkpoint(
        entries.select(
            "user_id", "tag", sqrt(squared_count / col("squares")).alias("value")
        )
    )


def _init_directions(entries: DataFrame, k: int) -> DataFrame:
    tag_totals = entries.groupBy("tag").agg(F.sum("value").alias("total"))
    top_tags = tag_totals.orderBy(desc("total"), "tag").limit(k).collect()
    one_hot_rows = [
        (row.tag, [float(cluster == index) for cluster in range(k)])
        for index, row in enumerate(top_tags)
    ]
    return create_small_df(
        entries.sparkSession, one_hot_rows, "tag string, direction array<double>"
    )


def _score_similarities(entries_with_directions: DataFrame, k: int) -> DataFrame:
    """Compute each asker's ``similarities`` to all clusters, the ``best`` similarity and its ``cluster``.

    The input holds the entries joined to their tag's ``direction``. Identical vectors get the same ``fingerprint``.
    """
    scale_sql = double_sql(FIXED_POINT_SCALE)
    similarity_exprs = [
        f"coalesce(sum(bigint(value * direction[{cluster}] * {scale_sql})), 0) / {scale_sql}"
        for cluster in range(k)
    ]
    scores = entries_with_directions.groupBy("user_id").agg(
        count("*").alias("n_tags"),
        bit_xor(xxhash64("tag", "value")).alias("fingerprint"),
        expr(f"array({', '.join(similarity_exprs)})").alias("similarities"),
    )
    scores_with_best = scores.withColumn("best", array_max("similarities"))
    return checkpoint(
        scores_with_best.withColumn(
            "cluster", array_position("similarities", col("best")).cast("int") - 1
        )
    )


def _assign_clusters(scores: DataFrame, k: int) -> DataFrame:
    """Assign each asker to the most similar cluster, reseeding empty clusters with the worst-fitting vectors."""
    best_fingerprints = dict(
        scores.groupBy("cluster").agg(max_by("fingerprint", "best")).collect()
    )
    empty_clusters = [
        cluster for cluster in range(k) if cluster not in best_fingerprints
    ]
    label = col("cluster")
    if empty_clusters:
        candidates = scores.filter(
            ~col("fingerprint").isin(list(best_fingerprints.values()))
        )
        least_similar = (
            candidates.select("best", "fingerprint")
            .distinct()
            .orderBy("best", "fingerprint")
            .limit(len(empty_clusters))
        )
        for cluster, row in zip(empty_clusters, least_similar.collect()):
            label = when(col("fingerprint") == row.fingerprint, cluster).otherwise(
                label
            )
    return scores.select("user_id", label.alias("cluster"))


def _update_directions(labelled_entries: DataFrame, k: int) -> tuple[DataFrame, float]:
    """Return each cluster's L2-normalized vector sum and the total similarity, which equals the sum of the norms."""
    sums_sql = ", ".join(
        f"sum(if(cluster = {cluster}, value, 0D))" for cluster in range(k)
    )
    tag_sums = checkpoint(
        labelled_entries.groupBy("tag").agg(expr(f"array({sums_sql})").alias("sums"))
    )
    squared_norms = tag_sums.selectExpr(
        *[f"sum(pow(sums[{cluster}], 2D))" for cluster in range(k)]
    ).first()
    norms = [math.sqrt(squared_norm or 0.0) for squared_norm in squared_norms]
    normalized_sql = ", ".join(
        f"sums[{cluster}] / {double_sql(norm or 1.0)}"
        for cluster, norm in enumerate(norms)
    )
    return tag_sums.selectExpr("tag", f"array({normalized_sql}) AS direction"), sum(
        norms
    )
