"""Tests for cluster assignment, seeding and fitting on datasets small enough to verify by hand or by brute force."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from segmentry.bounded import create_small_df
from segmentry.clustering import blocks
from segmentry.clustering.kmeans import (
    StopRule,
    fit,
    fit_all,
    fit_sequentially,
    compute_totals,
    compute_point_totals,
)
from segmentry.clustering.labelling import (
    assign_clusters,
    assign_each_k,
    assign_with_runner_up,
    explode_distances,
)
from segmentry.clustering.minibatch import bucket_points, fit_minibatch
from segmentry.clustering.seeding import (
    draw_spread_vectors,
    draw_vectors,
    rows_to_centroids,
)
from segmentry.clustering.training import ModelKey, TrainingSet
from segmentry.jobs.refitting import fit_with_checkpoints
from tests.support import brute_force
from tests.support.compare import assert_same_rows
from tests.support.made_up import points

CLUSTERED_POINTS = [
    (0, 0, 0),
    (0, 2, 0),
    (10, 0, 0),
    (10, 2, 0),
    (0, 0, 10),
    (0, 2, 10),
]


@pytest.fixture(params=[3, 40], ids=["in SQL", "in NumPy"])
def width(request):
    return request.param


def pad_vectors(vectors, width):
    vectors = np.array(vectors, dtype=float).reshape(len(vectors), -1)
    return np.pad(vectors, [(0, 0), (0, width - vectors.shape[1])])


def make_training_set(spark, vectors, width):
    return TrainingSet(
        points(spark, pad_vectors(vectors, width)), width, id_column="point_id"
    )


def test_pass_count_includes_pass_that_detects_convergence(spark, width):
    expected = pad_vectors([(0, 1, 0), (10, 1, 0), (0, 1, 10)], width).tolist()
    with make_training_set(spark, CLUSTERED_POINTS, width) as training:
        full_model = fit(training, pad_vectors(CLUSTERED_POINTS[::2], width))
        one_pass_model = fit(
            training, pad_vectors(CLUSTERED_POINTS[::2], width), StopRule(max_passes=1)
        )
    assert (full_model.centroids.tolist(), full_model.passes, full_model.converged) == (
        expected,
        2,
        True,
    )
    assert (
        one_pass_model.centroids.tolist(),
        one_pass_model.passes,
        one_pass_model.converged,
    ) == (expected, 1, False)


def test_convergence_requires_total_centroid_shift_strictly_below_tolerance(spark):
    with make_training_set(spark, CLUSTERED_POINTS, 3) as training:
        assert [
            fit(training, CLUSTERED_POINTS[::2], StopRule(tolerance)).passes
            for tolerance in (1.5, 3.0, 3.1)
        ] == [2, 2, 1]


def test_empty_cluster_centroid_resets_to_origin(spark, width):
    with make_training_set(spark, [10, 12], width) as training:
        model = fit(training, pad_vectors([10, 99], width))
        assert model.centroids.tolist() == pad_vectors([11, 0], width).tolist()
        assert compute_totals(training, model.centroids).sizes == [2, 0]


def test_ties_resolve_to_lowest_cluster_index(spark, width):
    assert (
        assign_clusters(
            points(spark, pad_vectors([1], width)), pad_vectors([5, 2, 0], width)
        )
        .first()
        .cluster
        == 1
    )
    with make_training_set(spark, [1], width) as training:
        assert compute_totals(training, pad_vectors([5, 2, 0], width)).sizes == [
            0,
            1,
            0,
        ]
        assert compute_totals(training, pad_vectors([2 + 1e-10, 0], width)).sizes == [
            0,
            1,
        ]
        assert compute_totals(
            training, pad_vectors([2 + 1e-10, 0], width), tie=1e-9
        ).sizes == [1, 0]


def test_batch_and_sequential_updates_can_converge_to_different_models(spark, width):
    with make_training_set(spark, [0, 2, 3, 6], width) as training:
        batch_model, sequential_model = (
            fit_fn(training, pad_vectors([3, 2], width))
            for fit_fn in (fit, fit_sequentially)
        )
    assert (batch_model.centroids[:, 0].tolist(), batch_model.passes) == ([4.5, 1], 2)
    assert (sequential_model.centroids[:, 0].tolist(), sequential_model.passes) == (
        [6, 5 / 3],
        3,
    )


@pytest.mark.parametrize("start", [[], [[1, 2]], [[1, 2, np.nan]], [1, 2, 3]])
def test_fit_rejects_invalid_initial_centroids(spark, start):
    with make_training_set(spark, CLUSTERED_POINTS, 3) as training, pytest.raises(
        ValueError, match="3 finite coordinates"
    ):
        fit(training, start)


@pytest.mark.parametrize(
    ("vector", "reason"),
    [
        (None, "null_vector"),
        ([1.0], "wrong_length"),
        ([1.0, None], "null_element"),
        ([1.0, np.inf], "not_finite"),
    ],
)
def test_training_set_rejects_invalid_vectors(spark, vector, reason):
    with pytest.raises(
        Exception, match=f"2 finite features, but one has the defect {reason}"
    ):
        TrainingSet(
            create_small_df(
                spark, [([0.0, 0.0],), (vector,)], "features array<double>"
            ),
            2,
        )


def test_checkpoint_resume_rejects_different_initial_centroids(spark, tmp_path):
    with make_training_set(spark, CLUSTERED_POINTS, 3) as training:
        fit_with_checkpoints(
            training, CLUSTERED_POINTS[:2], str(tmp_path), StopRule(max_passes=1)
        )
        with pytest.raises(ValueError, match="another start"):
            fit_with_checkpoints(training, CLUSTERED_POINTS[2:4], str(tmp_path))


def test_shared_scan_fits_match_separate_fits(spark, width):
    vectors = np.random.default_rng(1).normal(size=(240, width))
    points_df = points(spark, vectors).withColumn(
        "side", when(col("point_id") < 200, "left").otherwise("right")
    )
    vectors_by_side = {"left": vectors[:200], "right": vectors[200:]}
    initial_centroids = {
        ModelKey(side, k): vectors_by_side[side][:k]
        for side in vectors_by_side
        for k in (1, 2, 5)
    }
    with TrainingSet(
        points_df, width, group_column="side", groups=list(vectors_by_side)
    ) as training:
        models = fit_all(training, initial_centroids)
    for key, model in models.items():
        expected = brute_force.kmeans(
            vectors_by_side[key.group], initial_centroids[key]
        )
        assert (
            model.centroids == pytest.approx(expected.centroids)
            and model.passes == expected.passes
        )


def test_distances_are_bitwise_identical_across_implementations(spark, width):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(50, width))
    centroids = rng.normal(size=(4, width))
    centroids[3] = centroids[1]
    points_df = points(spark, vectors)
    distances = brute_force.distances(vectors, centroids)
    order = distances.argsort(axis=1, kind="stable")

    rows = sorted(explode_distances(points_df, centroids).drop("features").collect())
    assert rows == [
        (point, cluster, x, cluster == order[point, 0])
        for (point, cluster), x in np.ndenumerate(distances)
    ]
    ranked_rows = sorted(
        assign_with_runner_up(points_df, centroids).drop("features").collect()
    )
    assert ranked_rows == [
        (point, a, distances[point, a], b, distances[point, b])
        for point, (a, b, *_) in enumerate(order)
    ]
    per_k_rows = sorted(
        assign_each_k(points_df, {2: centroids[:2], 4: centroids})
        .drop("features")
        .collect()
    )
    assert per_k_rows == [
        (point, k, dists[:k].argmin(), dists[:k].min())
        for point, dists in enumerate(distances)
        for k in (2, 4)
    ]
    assert compute_point_totals(points_df, centroids).sizes == brute_force.sizes(
        vectors, centroids
    )


def test_single_centroid_has_no_runner_up(spark, width):
    actual_df = assign_with_runner_up(
        points(spark, pad_vectors([3], width)), pad_vectors([0], width)
    ).drop("features")
    assert_same_rows(actual_df, [(0, 0, 3.0, None, None)])


def test_sum_blocks_tree_aggregates_partial_results(spark, monkeypatch):
    monkeypatch.setattr(blocks, "FAN_IN", 2)
    points_df = points(spark, np.arange(40).reshape(20, 2), partitions=7)
    weighted_df = points_df.withColumns({"slot": lit(0), "weight": lit(2.0)})
    total = blocks.sum_blocks(
        blocks.pack_blocks(weighted_df, 2),
        2,
        7,
        lambda slot, vectors, weights: weights @ vectors,
        (2,),
    )
    assert total.tolist() == [760, 800]


def test_sampling_depends_on_seed_but_not_row_order(spark):
    vectors = np.random.default_rng(3).normal(size=(100, 3))

    def sample_centroids(points_df, seed):
        with TrainingSet(points_df, 3) as training:
            (uniform_rows,) = draw_vectors(training, 4, seed).values()
            return (
                rows_to_centroids(uniform_rows).tolist(),
                rows_to_centroids(draw_spread_vectors(training, 4, seed)).tolist(),
            )

    baseline = sample_centroids(points(spark, vectors, partitions=1), seed=7)
    assert baseline == sample_centroids(
        points(spark, vectors[::-1], partitions=6), seed=7
    )
    assert baseline != sample_centroids(points(spark, vectors, partitions=1), seed=8)


def test_sampling_is_uniform_over_distinct_vectors(spark):
    with make_training_set(
        spark, [0.0] * 200 + [-0.0] * 100 + [1, 2, 3], 3
    ) as training:
        samples = draw_vectors(training, 1, draws=2000).values()
    counts = Counter(rows[0].point_id for rows in samples)
    assert counts.keys() == {0, 300, 301, 302} and all(
        420 < count < 580 for count in counts.values()
    )


@pytest.mark.parametrize("draw", [draw_vectors, draw_spread_vectors])
def test_seeding_fails_with_too_few_distinct_vectors(spark, draw):
    with make_training_set(spark, [1, 1, 1, 2], 3) as training, pytest.raises(
        ValueError, match="only 2"
    ):
        draw(training, 3)


def test_spread_seeding_covers_small_distant_clusters(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(520, 3))
    vectors[:20, 0] += np.repeat([100, 200, 300, 400], 5)
    with make_training_set(spark, vectors, 3) as training:
        assert sorted(
            (rows_to_centroids(draw_spread_vectors(training, 5))[:, 0] / 100).round()
        ) == [0, 1, 2, 3, 4]


def test_minibatch_fit_captures_single_outlier(spark):
    vectors = np.vstack(
        [np.random.default_rng(5).normal(size=(5000, 3)), [[900, 0, 0]]]
    )
    centroids = fit_minibatch(
        points(spark, vectors), 3, vectors[:3], batch_share=0.1
    ).centroids
    full_batch_centroids = brute_force.kmeans(vectors, vectors[:3]).centroids
    assert brute_force.cost(vectors, centroids) <= 1.25 * brute_force.cost(
        vectors, full_batch_centroids
    )


@pytest.mark.parametrize("size", [1000, 100_000])
def test_minibatches_cover_every_point_at_any_size(spark, size):
    points_df = spark.range(size).selectExpr(
        "id AS point_id", "array(pow(id, 3)) AS features"
    )
    bucketed_df = bucket_points(points_df, np.zeros(1), buckets=8, seed=1)
    assert (
        bucketed_df.groupBy("features")
        .sum("weight")
        .filter("abs(`sum(weight)` - 1) < 1e-9")
        .count()
        == size
    )
    assert [
        row[1] for row in bucketed_df.groupBy("bucket").sum("weight").collect()
    ] == pytest.approx([size / 8] * 8, rel=0.3)


def test_runner_up_differs_from_nearest_cluster_when_all_distances_overflow(
    spark, width
):
    row = assign_with_runner_up(
        points(spark, [[1e200] * width]), np.eye(width)[:3]
    ).first()
    assert (row.cluster, row.second_cluster, row.second_distance) == (0, 1, np.inf)
