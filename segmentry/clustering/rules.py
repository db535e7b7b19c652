"""Interpretable threshold rules that reproduce a segmentation, taken from the leaves of a small decision tree."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, count, expr, percentile_approx

from segmentry.bounded import nested_literal
from segmentry.clustering.training import TrainingSet
from segmentry.functions.vectors import double_sql

# Candidate thresholds are these quantiles, computed per cluster so that small clusters are represented.
QUANTILES = np.linspace(0, 1, 101).tolist()


@dataclass(frozen=True, eq=False)
class Rule:
    """A region bounded by ``low < value <= high`` on every feature, with its point count per cluster."""

    low: np.ndarray
    high: np.ndarray
    counts: np.ndarray

    @property
    def predicted(self) -> int:
        """The most frequent cluster. Ties resolve to the lowest index."""
        return int(self.counts.argmax())

    def conditions(self, feature_names: Sequence[str]) -> list[tuple[str, str, float]]:
        """Return a (name, comparison, threshold) tuple for each finite bound."""
        return [
            (name, comparison, threshold)
            for name, low, high in zip(feature_names, self.low, self.high, strict=True)
            for comparison, threshold in ((">", low), ("<=", high))
            if np.isfinite(threshold)
        ]

    def text(self, feature_names: Sequence[str]) -> str:
        """Format the rule as a string such as ``Reputation>120 AND Views<=40``."""
        predicates = [
            f"{name}{comparison}{np.format_float_positional(threshold, trim='-')}"
            for name, comparison, threshold in self.conditions(feature_names)
        ]
        return " AND ".join(predicates) or "TRUE"


RuleSplit = tuple[Rule, Rule]


def learn_rules(
    labelled_df: DataFrame, columns: Sequence[str], k: int, max_rules: int = 16
) -> list[Rule]:
    """Learn mutually exclusive, exhaustive rules on ``columns`` that predict each point's ``cluster``.

    The tree grows best-first, by the largest decrease in Gini impurity. Each split costs one histogram scan.
    """
    quantiles = array(*[percentile_approx(column, QUANTILES) for column in columns])
    cluster_stats = (
        labelled_df.groupBy("cluster")
        .agg(count("*").alias("n"), quantiles.alias("quantiles"))
        .collect()
    )
    root = Rule(
        np.full(len(columns), -np.inf), np.full(len(columns), np.inf), np.zeros(k)
    )
    for row in cluster_stats:
        root.counts[row.cluster] = row.n
    if len(cluster_stats) < 2:
        return [root]
    thresholds = np.sort(np.hstack([row.quantiles for row in cluster_stats]))

    points = labelled_df.withColumn("features", array(*columns))
    splits: dict[Rule, RuleSplit] = {}
    with TrainingSet(
        points, len(columns), group_column="cluster", groups=range(k)
    ) as training:
        candidate_splits = _find_best_splits(training, [root], thresholds)
        while candidate_splits and len(splits) + 1 < max_rules:
            best_rule = max(
                candidate_splits,
                key=lambda rule: _gini_gain(
                    rule.counts, candidate_splits[rule][0].counts
                ),
            )
            splits[best_rule] = candidate_splits.pop(best_rule)
            candidate_splits |= _find_best_splits(
                training, splits[best_rule], thresholds
            )
    return _pruned_leaves(root, splits)


def apply_rules(
    df: DataFrame,
    rules: Sequence[Rule],
    columns: Sequence[str],
    feature_names: Sequence[str],
) -> DataFrame:
    """Add each row's matching ``rule``, formatted with ``feature_names``, and its ``predicted`` cluster."""
    cases = []
    for rule_idx, rule in enumerate(rules):
        predicates = [
            f"{column} {op} {double_sql(threshold)}"
            for column, op, threshold in rule.conditions(columns)
        ]
        cases.append(f"WHEN {' AND '.join(predicates) or 'TRUE'} THEN {rule_idx}")
    outcomes = [
        {"rule": rule.text(feature_names), "predicted": rule.predicted}
        for rule in rules
    ]
    outcome = nested_literal(outcomes, "array<struct<rule: string, predicted: int>>")[
        expr(f"CASE {' '.join(cases)} END")
    ]
    return df.withColumn("_outcome", outcome).select(*df.columns, "_outcome.*")


def _gini_gain(counts: np.ndarray, left_counts: np.ndarray) -> np.ndarray:
    """Return the size-weighted decrease in Gini impurity from splitting ``left_counts`` off a node."""

    def weighted_impurity(node_counts: np.ndarray) -> np.ndarray:
        size = node_counts.sum(axis=-1)
        return size - np.square(node_counts).sum(axis=-1) / np.maximum(size, 1)

    return (
        weighted_impurity(counts)
        - weighted_impurity(left_counts)
        - weighted_impurity(counts - left_counts)
    )


def _find_best_splits(
    training: TrainingSet, rules: Sequence[Rule], thresholds: np.ndarray
) -> dict[Rule, RuleSplit]:
    """Return the best split of each rule, omitting rules whose impurity cannot be reduced."""
    bounds = [(rule.low, rule.high) for rule in rules]
    num_bins = thresholds.shape[1] + 1
    shape = (len(rules), training.width, num_bins, len(training.groups))

    def compute_histogram(
        cluster: int, vectors: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        counts = np.zeros(shape)
        for rule_idx, (low, high) in enumerate(bounds):
            in_bounds = ((vectors > low) & (vectors <= high)).all(axis=1)
            for dim, values in enumerate(vectors[in_bounds].T):
                counts[rule_idx, dim, :, cluster] = np.bincount(
                    thresholds[dim].searchsorted(values), weights[in_bounds], num_bins
                )
        return counts

    splits = {}
    for rule, counts in zip(rules, training.sum(compute_histogram, shape)):
        left_counts = counts.cumsum(axis=1)[:, :-1]
        gains = _gini_gain(rule.counts, left_counts)
        best_idx = np.unravel_index(gains.argmax(), gains.shape)
        if gains[best_idx] > 0:
            is_split_dim = np.arange(training.width) == best_idx[0]
            splits[rule] = (
                Rule(
                    rule.low,
                    np.where(is_split_dim, thresholds[best_idx], rule.high),
                    left_counts[best_idx],
                ),
                Rule(
                    np.where(is_split_dim, thresholds[best_idx], rule.low),
                    rule.high,
                    rule.counts - left_counts[best_idx],
                ),
            )
    return splits


def _pruned_leaves(rule: Rule, splits: dict[Rule, RuleSplit]) -> list[Rule]:
    """Return the leaves of a rule's subtree, or the rule itself if they all predict the same cluster."""
    leaves = [
        leaf for child in splits.get(rule, ()) for leaf in _pruned_leaves(child, splits)
    ]
    return leaves if len({leaf.predicted for leaf in leaves}) > 1 else [rule]
