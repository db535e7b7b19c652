"""Tests comparing exact inner product search with a brute-force reference."""

import math

import numpy as np
import pytest

from segmentry.bounded import create_small_df
from segmentry.llm import voronoi_search
from segmentry.llm.voronoi_search import TilingOptions, quantize, top_inner_products
from tests.llm.made_up import with_clashing_columns

SMALL_TILES = TilingOptions(queries_per_tile=8, vectors_per_tile=150)


def table(spark, rows):
    return with_clashing_columns(
        create_small_df(spark, rows, "vec_id bigint, vector array<bigint>")
    ).repartition(3)


def brute_force_search(queries, data, k, exclude_self=True):
    rows = []
    for query_id, query in queries:
        candidates = [
            (vec_id, vector)
            for vec_id, vector in data
            if vec_id != query_id or not exclude_self
        ]
        ranked = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
        )
        rows += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(ranked[:k], 1)
        ]
    return sorted(rows)


def search(spark, queries, data, k, exclude_self=True):
    result_df = top_inner_products(
        table(spark, queries), table(spark, data), k, exclude_self, SMALL_TILES
    )
    return sorted(result_df.collect())


def test_handles_ties_unequal_norms_zero_vectors_and_skew(spark):
    rng = np.random.default_rng(1)
    vectors = rng.integers(-2, 3, (600, 4)) * rng.integers(1, 4, (600, 1))
    vectors[rng.random(600) < 0.35] = [6, 6, -6, 3]
    vectors[:21] = 0
    data = list(enumerate(vectors.tolist(), -100))
    assert search(spark, data[::10], data, 7) == brute_force_search(data[::10], data, 7)


def test_clustered_data_has_low_replication_and_exact_results(spark, monkeypatch):
    captured_dfs = []
    original = voronoi_search._SearchPlan.deal_data
    monkeypatch.setattr(
        voronoi_search._SearchPlan,
        "deal_data",
        lambda *args: captured_dfs.append(original(*args)) or captured_dfs[-1],
    )
    rng = np.random.default_rng(2)
    vectors = np.repeat(1000 * np.eye(6, dtype=int), 300, axis=0) + rng.integers(
        -40, 41, (1800, 6)
    )
    data = list(enumerate(vectors.tolist()))
    assert search(spark, data[::15], data, 5) == brute_force_search(data[::15], data, 5)
    replicas_df = captured_dfs[0].select("group", "vec_id").distinct()
    assert (
        replicas_df.count()
        < 0.4 * len(data) * replicas_df.select("group").distinct().count()
    )


def test_handles_invalid_rows_duplicates_and_fewer_than_k_candidates(spark):
    valid_rows = [(1, [1, 2, 3]), (2, [4]), (3, []), (4, [-1, -1, -1, 9])]
    dirty_rows = [
        *valid_rows,
        valid_rows[0],
        (2, [5]),
        (None, [9, 9]),
        (5, None),
        (6, [1, None]),
    ]
    assert search(spark, dirty_rows, dirty_rows, 20) == brute_force_search(
        valid_rows, valid_rows, 20
    )


def test_scores_are_exact_beyond_double_precision_and_overflow_raises(spark):
    data = [(n, [2**30, n]) for n in range(5)]
    assert search(spark, data[1:2], data, 3, exclude_self=False) == brute_force_search(
        data[1:2], data, 3, exclude_self=False
    )
    with pytest.raises(ValueError, match="too long"):
        search(spark, [(1, [2**32])], [(2, [2**32])], 1)


@pytest.mark.parametrize(
    ("queries", "data"), [([], [(1, [1])]), ([(1, [1])], []), ([(1, [0])], [(1, [0])])]
)
def test_returns_empty_without_queries_or_candidates(spark, queries, data):
    assert search(spark, queries, data, 3) == []


def test_quantize_rounds_down_and_returns_null_for_non_finite_vectors(spark):
    vectors = [
        [0.5, -0.001, 0.0156],
        [],
        None,
        [1.0, None],
        [math.nan],
        [math.inf],
        [-math.inf],
    ]
    actual = (
        create_small_df(spark, zip(vectors), "raw array<float>")
        .select(quantize("raw", 64))
        .collect()
    )
    assert [row[0] for row in actual] == [[32, -1, 0], [], *[None] * 5]
