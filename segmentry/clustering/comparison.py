"""Compare segmentations of the same users, independently of cluster numbering."""

from __future__ import annotations

from collections.abc import Mapping
from fractions import Fraction
from functools import cache
from itertools import combinations
from math import comb

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import when

from segmentry.functions.masks import ModelName
from segmentry.functions.vectors import nearest
from segmentry.operators.columns import with_columns_evaluated_once
from segmentry.operators.scaling import ActivitySpace

# Matching enumerates every subset of the clusters, so its cost is exponential in k.
MAX_MATCHED_CLUSTERS = 18


def contingency_tables(
    users: DataFrame,
    spaces: Mapping[str, ActivitySpace],
    models: Mapping[ModelName, np.ndarray],
) -> dict[tuple[ModelName, ModelName], np.ndarray]:
    """Build a contingency table for each pair of models, in input order, over the users eligible for both.

    Each model's label is added as a column of the same row, which avoids joining the cluster assignments.
    """
    label_cols = {name: f"label_{index}" for index, name in enumerate(models)}
    labelled = with_columns_evaluated_once(
        users, {f"vector_{mask}": space.vector() for mask, space in spaces.items()}
    )
    for (mask, k), centroids in models.items():
        label = when(
            spaces[mask].admits(), nearest(centroids, f"vector_{mask}")["cluster"]
        )
        labelled = with_columns_evaluated_once(labelled, {label_cols[mask, k]: label})

    model_pairs = list(combinations(models, 2))
    cells_sql = ", ".join(
        f"({index} AS pair, {label_cols[a]} AS a, {label_cols[b]} AS b)"
        for index, (a, b) in enumerate(model_pairs)
    )
    counts = (
        labelled.groupBy(*label_cols.values())
        .count()
        .selectExpr("count", f"inline(array({cells_sql}))")
        .dropna()
        .groupBy("pair", "a", "b")
        .sum("count")
    )
    tables = {
        (a, b): np.zeros((len(models[a]), len(models[b])), dtype=np.int64)
        for a, b in model_pairs
    }
    for pair_index, a, b, count in counts.collect():
        tables[model_pairs[pair_index]][a, b] = count
    return tables


def adjusted_rand_index(table: np.ndarray) -> float:
    """Return the adjusted Rand index (Hubert and Arabie, 1985), or 1 if it is undefined.

    Pair counts use Python integers because they overflow 64 bits on large datasets.
    """

    def count_pairs(counts: np.ndarray) -> int:
        return sum(comb(count, 2) for count in counts.ravel().tolist())

    row_pairs = count_pairs(table.sum(axis=1))
    column_pairs = count_pairs(table.sum(axis=0))
    expected_index = Fraction(row_pairs * column_pairs, count_pairs(table.sum()) or 1)
    max_index = Fraction(row_pairs + column_pairs, 2)
    return (
        1.0
        if max_index == expected_index
        else float((count_pairs(table) - expected_index) / (max_index - expected_index))
    )


def find_best_matching(table: np.ndarray) -> tuple[int, ...]:
    """Return the column assigned to each row in the matching that maximizes agreement. Ties break lexicographically."""
    k = len(table)
    if table.shape != (k, k) or k > MAX_MATCHED_CLUSTERS:
        raise ValueError(
            f"matching needs two models with the same k, at most {MAX_MATCHED_CLUSTERS}"
        )
    counts = table.tolist()

    @cache
    def match_remaining_rows(
        unmatched_columns: frozenset[int],
    ) -> tuple[int, tuple[int, ...]]:
        """Return the negated agreement and the best assignment of the remaining rows to ``unmatched_columns``."""
        candidates = []
        for column in unmatched_columns:
            loss, assignment = match_remaining_rows(unmatched_columns - {column})
            candidates.append(
                (
                    loss - counts[k - len(unmatched_columns)][column],
                    (column, *assignment),
                )
            )
        return min(candidates, default=(0, ()))

    return match_remaining_rows(frozenset(range(k)))[1]
