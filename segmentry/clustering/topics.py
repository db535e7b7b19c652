"""Topic model of user interests, learned from all question tags.

Questions have only a few tags, so each is assumed to have a single topic. The model is a mixture of
multinomials, fitted by expectation maximisation (Nigam et al., 2000). A user's topic mix is the mean over
their questions. Topics are stored as a table with one row per tag, so there is no vocabulary limit, and each
iteration reads every distinct tag set once.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    explode_outer,
    expr,
    lit,
    ln,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    struct,
    transform,
)

from segmentry.bounded import nested_literal
from segmentry.clustering.convergence import NOT_STARTED, GainRule, FitOutcome
from segmentry.functions.tags import tag_set
from segmentry.functions.vectors import double_sql, vector_sum
from segmentry.operators.skew import SkewJoin, skew_join, top_per_group
from segmentry.workspace import checkpoint

# Pseudocount added to every topic-tag pair, so that no tag has zero probability in a topic.
SMOOTHING = 0.1
TOPIC_STOP = GainRule(min_gain=2e-3)


@dataclass(frozen=True)
class Topics:
    """A fitted topic model."""

    mixes: DataFrame
    """``user_id``, ``n_questions`` and ``mix``, the user's topic distribution."""
    tag_weights: DataFrame
    """``topic``, ``tag`` and ``weight``, the probability of the tag in the topic."""
    outcome: FitOutcome

    def leading_tags(self, count: int) -> dict[int, list[str]]:
        """Return the ``count`` most probable tags of each topic."""
        rows = top_per_group(
            self.tag_weights, ["topic"], [desc("weight"), "tag"], count
        ).collect()
        top_tags = {}
        for row in sorted(rows, key=lambda row: row.rank):
            top_tags.setdefault(row.topic, []).append(row.tag)
        return top_tags


def fit_topics(
    questions_df: DataFrame, k: int, stop_rule: GainRule = TOPIC_STOP
) -> Topics:
    """Fit ``k`` topics. An iteration's gain is its relative improvement in log-likelihood.

    Questions without tags are assigned the prior topic distribution.
    """
    tagged_df = questions_df.select(
        "user_id", sort_array(tag_set("tags")).alias("tags")
    )
    user_counts_df = checkpoint(
        tagged_df.groupBy("user_id", "tags").agg(F.count("*").alias("n"))
    )
    set_counts_df = user_counts_df.groupBy("tags").agg(F.sum("n").alias("n"))
    tag_sets_df = checkpoint(
        set_counts_df.withColumn("set_id", monotonically_increasing_id())
    )
    tags_df = tag_sets_df.select("set_id", "n", explode_outer("tags").alias("tag"))

    tag_join = SkewJoin(tags_df, "tag")
    memberships_df = _init_memberships(tags_df, k)
    priors = np.full(k, 1 / k)
    prev_log_likelihood = -math.inf
    outcome = NOT_STARTED
    while not stop_rule.ends(outcome):
        weights_df = _update_tag_weights(tags_df, memberships_df, k)
        memberships_df = _update_memberships(tag_join, weights_df, priors)
        log_likelihood, *sizes = (
            memberships_df.agg(expr("sum(n * likelihood)"), *_topic_sums(k))
            .fillna(0.0)
            .first()
        )
        priors = (np.array(sizes) + SMOOTHING) / (sum(sizes) + k * SMOOTHING)
        outcome = FitOutcome(
            outcome.passes + 1,
            log_likelihood - prev_log_likelihood
            <= stop_rule.min_gain * abs(log_likelihood),
        )
        prev_log_likelihood = log_likelihood

    set_memberships_df = checkpoint(
        tag_sets_df.join(memberships_df, "set_id").select("tags", "membership")
    )
    mix = array(*[total / F.sum("n") for total in _topic_sums(k)])
    grouped_by_user = skew_join(
        user_counts_df, set_memberships_df, "tags", "inner"
    ).groupBy("user_id")
    return Topics(
        grouped_by_user.agg(F.sum("n").alias("n_questions"), mix.alias("mix")),
        weights_df.select(posexplode("weights").alias("topic", "weight"), "tag"),
        outcome.reported("the topic model"),
    )


def _topic_sums(k: int) -> list[Column]:
    return [expr(f"sum(n * membership[{topic}])") for topic in range(k)]


def _init_memberships(tags_df: DataFrame, k: int) -> DataFrame:
    """Initialise memberships by anchoring a topic on each of the k most common primary tags.

    A question's primary tag is its tag with the highest global frequency. Unlike taking the k most frequent tags,
    this excludes tags that only co-occur with a more frequent one.
    """
    tag_counts_df = checkpoint(tags_df.groupBy("tag").agg(F.sum("n").alias("spread")))
    primary_tag = F.max(struct("spread", "tag"))["tag"]
    primary_tags_df = checkpoint(
        skew_join(tags_df, tag_counts_df, "tag", "inner")
        .groupBy("set_id", "n")
        .agg(primary_tag.alias("head"))
    )
    top_tags_df = (
        primary_tags_df.groupBy("head")
        .agg(F.sum("n").alias("n"))
        .orderBy(desc("n"), "head")
        .limit(k)
    )
    anchors = {
        row.head: one_hot
        for row, one_hot in zip(top_tags_df.collect(), np.eye(k).tolist())
    }
    membership = coalesce(
        nested_literal(anchors, "map<string, array<double>>")[col("head")],
        lit([1 / k] * k),
    )
    return primary_tags_df.select("set_id", membership.alias("membership"))


def _update_tag_weights(
    tags_df: DataFrame, memberships_df: DataFrame, k: int
) -> DataFrame:
    """M-step: compute ``weights``, the per-topic probabilities of each ``tag``."""
    joined_df = tags_df.filter(col("tag").isNotNull()).join(
        memberships_df.select("set_id", "membership"), "set_id"
    )
    smoothed_counts = array(*[total + SMOOTHING for total in _topic_sums(k)])
    counts_df = checkpoint(
        joined_df.groupBy("tag").agg(smoothed_counts.alias("counts"))
    )
    totals = counts_df.agg(vector_sum("counts", k)).first()[0]
    weights_sql = ", ".join(
        f"counts[{topic}] / {double_sql(total or 1.0)}"
        for topic, total in enumerate(totals)
    )
    return counts_df.selectExpr("tag", f"array({weights_sql}) AS weights")


def _update_memberships(
    tag_join: SkewJoin, weights_df: DataFrame, priors: np.ndarray
) -> DataFrame:
    """E-step: compute each tag set's posterior topic ``membership`` and log ``likelihood``."""
    log_joint = [
        expr(f"coalesce(sum(logs[{topic}]), 0D)") + math.log(prior)
        for topic, prior in enumerate(priors)
    ]
    log_weights_df = weights_df.select("tag", transform("weights", ln).alias("logs"))
    scored_df = (
        tag_join.join(log_weights_df)
        .groupBy("set_id", "n")
        .agg(array(*log_joint).alias("joint"))
    )
    likelihood_sql = "peak + ln(aggregate(joint, 0D, (odds, score) -> odds + exp(score - peak))) AS likelihood"
    membership_sql = "transform(joint, score -> exp(score - likelihood)) AS membership"
    likelihood_df = scored_df.selectExpr("*", "array_max(joint) AS peak").selectExpr(
        "*", likelihood_sql
    )
    return checkpoint(
        likelihood_df.selectExpr("set_id", "n", "likelihood", membership_sql)
    )
