"""Edge-case tests for clustering algorithms other than standard k-means, and for evaluation metrics."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from segmentry.bounded import create_small_df
from segmentry.clustering.bisecting import fit_bisecting_tree
from segmentry.clustering.comparison import adjusted_rand_index, find_best_matching
from segmentry.clustering.convergence import GainRule, NotConverged
from segmentry.clustering.cosine import cluster_by_cosine
from segmentry.clustering.density import density_clusters
from segmentry.clustering.evaluation import (
    separation,
    silhouette_scores,
    calinski_harabasz_score,
)
from segmentry.clustering.kmeans import StopRule, compute_totals
from segmentry.clustering.kmedians import fit_kmedians, lower_medians
from segmentry.clustering.minibatch import fit_minibatch
from segmentry.clustering.mixture import fit_mixture
from segmentry.clustering.neighbours import CellTree, SearchOptions, nearest_neighbours
from segmentry.clustering.projection import PrincipalComponents
from segmentry.clustering.rules import apply_rules, learn_rules
from segmentry.clustering.stability import bootstrap_stability
from segmentry.clustering.topics import fit_topics
from segmentry.clustering.training import TrainingSet
from segmentry.plans import catalogue
from tests.support import brute_force
from tests.support.compare import assert_same_rows
from tests.support.made_up import points
from tests.support.neighbours import assert_valid_neighbours


@pytest.mark.parametrize(
    ("width", "clumps", "extent"), [(1, 25, 40), (2, 60, 13), (3, 90, 8)]
)
def test_dbscan_matches_brute_force_on_barely_connected_clusters(
    spark, width, clumps, extent
):
    rng = np.random.default_rng(width)
    locations = rng.uniform(-extent / 2, extent / 2, (clumps, width))
    sizes = rng.integers(1, 25, clumps)
    centres = np.repeat(locations, sizes, axis=0)
    vectors = (centres + rng.uniform(-0.15, 0.15, centres.shape)).round(2)
    actual = density_clusters(points(spark, vectors), width, "point_id", 1.0, 8).select(
        "point_id", "role", "segment"
    )
    assert_same_rows(actual, brute_force.dbscan(range(len(vectors)), vectors, 1.0, 8))


@pytest.mark.parametrize(("gap", "segments"), [(0.99, 1), (1.01, 2)])
def test_dbscan_merges_clusters_only_when_a_pair_is_within_radius(spark, gap, segments):
    direction = np.array([1, 1]) / math.sqrt(2)
    normal = np.array([1, -1]) / math.sqrt(2)
    line = np.linspace(0, 2, 300)[:, None] * direction
    vectors = np.vstack([line, line + 1.02 * normal, line[171] + gap * normal])
    actual = density_clusters(points(spark, vectors), 2, "point_id", 1.0, 2)
    assert actual.select("segment").distinct().count() == segments


def test_dbscan_separates_dense_cells_just_beyond_radius_after_deep_refinement(spark):
    line = 0.1 + 0.2 * 0.5 ** np.arange(18)[:, None] * [1, 1]
    vectors = np.vstack([line, line + (1 + 1e-11) * np.array([1, -1]) / math.sqrt(2)])
    actual = density_clusters(points(spark, vectors), 2, "point_id", 1.0, 2)
    assert {row.segment for row in actual.collect()} == {0, 18}


@pytest.mark.parametrize("far", [2.0**52, -(2.0**57), 2.0**58, 1e20, -1e150])
def test_dbscan_matches_brute_force_on_large_coordinates(spark, far):
    steps = [0, 0, 1, 3, 4, 8, 8, 8]
    vectors = np.array(
        [[0.0, 0.0]] * 3
        + [[far + step * np.spacing(far), 0.4 * n] for n, step in enumerate(steps)]
    )
    actual = density_clusters(points(spark, vectors), 2, "point_id", 1.2, 3).select(
        "point_id", "role", "segment"
    )
    assert_same_rows(actual, brute_force.dbscan(range(len(vectors)), vectors, 1.2, 3))


def test_dbscan_assigns_border_point_to_lowest_segment_with_inclusive_radius(spark):
    vectors = [[3], [3], [3], [2], [1], [0], [-1], [-1], [-1], [9]]
    clustered_df = density_clusters(points(spark, vectors), 1, "point_id", 1.0, 5)
    actual = clustered_df.orderBy("point_id").select("role", "segment")
    right = [("border", 3)] * 3 + [("core", 3)]
    left = [("core", 5)] + [("border", 5)] * 3
    assert actual.collect() == [*right, ("border", 3), *left, ("noise", None)]


def test_nearest_neighbours_handles_deep_tree_with_skewed_cells(spark):
    vectors = np.random.default_rng(1).normal(size=(900, 4))
    vectors[::3] = 0
    options = SearchOptions(max_cell_size=30, max_pivots=8, max_visitors=100)
    assert_valid_neighbours(
        nearest_neighbours(points(spark, vectors), 4, 3, options),
        range(900),
        vectors,
        3,
    )


def test_beam_width_stays_small_with_many_cells(spark, monkeypatch):
    beam_widths = []
    original_beam_for = CellTree.beam_for

    def record_beam_width(*args):
        beam_widths.append(original_beam_for(*args))
        return beam_widths[-1]

    monkeypatch.setattr(CellTree, "beam_for", record_beam_width)
    vectors = np.random.default_rng(7).normal(size=(4000, 16))
    actual = nearest_neighbours(
        points(spark, vectors), 16, 5, SearchOptions(max_cell_size=120)
    )
    assert_valid_neighbours(actual, range(4000), vectors, 5)
    assert beam_widths[0] <= 10


def test_nearest_neighbours_unchanged_with_tiled_cells_and_joined_levels(
    spark, request
):
    df = points(spark, np.random.default_rng(8).normal(size=(600, 8)))
    expected = nearest_neighbours(
        df, 8, 2, SearchOptions(max_cell_size=80, max_pivots=8)
    ).collect()
    request.getfixturevalue("nothing_is_small")
    options = SearchOptions(max_cell_size=80, max_pivots=8, max_visitors=50)
    assert_same_rows(nearest_neighbours(df, 8, 2, options), expected)


@pytest.mark.parametrize("jitter", [1e-5, 1e-11])
def test_nearest_neighbours_handles_near_duplicates(spark, jitter):
    rng = np.random.default_rng(6)
    originals = np.repeat(rng.normal(size=(16, 8)), [300] + [40] * 15, axis=0)
    vectors = originals + rng.normal(0, jitter, originals.shape)
    assert_valid_neighbours(
        nearest_neighbours(points(spark, vectors), 8, 5), range(900), vectors, 5
    )


@pytest.mark.parametrize("values", [[], [1], [1, 1], [1, 2, 4], [0] * 9 + [5]])
def test_nearest_neighbours_handles_empty_and_small_inputs(spark, values):
    vectors = np.reshape(values, (-1, 1)).astype(float)
    assert_valid_neighbours(
        nearest_neighbours(points(spark, vectors), 1, 5), range(len(values)), vectors, 5
    )


@pytest.mark.parametrize("width", [2, 20])
def test_medians_are_exact_for_nearly_equal_values(spark, width):
    vectors = 1e6 + np.random.default_rng(2).integers(0, 300, (400, width)) * 1e-9
    centres = np.array([[-5.0] * width, [1e9] * width])
    with TrainingSet(points(spark, vectors), width) as training:
        assert lower_medians(training, centres).tolist() == [
            np.sort(vectors, axis=0)[199].tolist(),
            [1e9] * width,
        ]


def test_kmedians_is_robust_to_outliers(spark):
    with TrainingSet(
        points(spark, [[1], [2], [3], [4], [20], [21], [1e12]]), 1
    ) as training:
        model = fit_kmedians(training, [[1], [20]])
    assert (model.centroids.tolist(), model.passes, model.converged) == (
        [[2], [21]],
        2,
        True,
    )


@pytest.mark.parametrize(
    "values", [[7, 7], [0, 0, 1, 5], [1e8, np.nextafter(1e8, 2e8), 1e8, 3]]
)
def test_bisecting_stops_at_one_leaf_per_distinct_vector(spark, values):
    df = points(spark, [[value, 0.1] for value in values])
    with TrainingSet(df, 2) as training:
        leaves = (
            fit_bisecting_tree(training, 8)
            .transform(df)
            .select("features", "path")
            .distinct()
            .collect()
        )
    assert len(leaves) == len({leaf.path for leaf in leaves}) == len(set(values))


def test_bisecting_split_runs_to_convergence(spark):
    vectors = np.random.default_rng(7).lognormal(size=(2000, 1))
    with TrainingSet(points(spark, vectors), 1) as training:
        tree = fit_bisecting_tree(training, 2)
    assert tree.outcome.converged
    assert tree.splits[0][1] == pytest.approx(
        np.array([node.mean for node in tree.nodes[1:]]), abs=1e-4
    )


@pytest.mark.parametrize(
    "name",
    [
        "bisecting_segments",
        "gaussian_mixture_segments",
        "tag_cosine_clustering",
        "tag_topic_profiles",
    ],
)
def test_fit_warns_and_saves_non_convergence_at_max_passes(
    spark, sample_dir, tmp_path, name
):
    stop_rule = (
        StopRule(max_passes=1)
        if name == "bisecting_segments"
        else GainRule(0.0, max_passes=1)
    )
    with pytest.warns(NotConverged, match="after 1 passes"):
        catalogue()[name](spark, sample_dir, f"{tmp_path}/model", stop=stop_rule)
    assert spark.read.parquet(f"{tmp_path}/model").select(
        "converged"
    ).distinct().collect() == [(False,)]


def test_minibatch_reports_non_convergence_at_max_passes(spark):
    with pytest.warns(NotConverged):
        model = fit_minibatch(
            points(spark, [[1], [2], [9]]),
            1,
            [[0], [3]],
            0.5,
            GainRule(0.0, max_passes=1),
        )
    assert (model.passes, model.converged) == (1, False)


def test_gaussian_mixture_recovers_unequal_variances(spark):
    rng = np.random.default_rng(3)
    vectors = np.vstack(
        [rng.normal(0, [0.2, 1.0], (3000, 2)), rng.normal(4, [2.0, 0.5], (1000, 2))]
    )
    with TrainingSet(points(spark, vectors), 2) as training:
        mixture = fit_mixture(training, [[1, 1], [2, 2]])
    assert mixture.weights == pytest.approx([0.75, 0.25], abs=0.01)
    assert np.sqrt(mixture.variances) == pytest.approx(
        np.array([[0.2, 1.0], [2.0, 0.5]]), rel=0.1
    )


@pytest.mark.parametrize(("distinct", "used"), [(6, 6), (9, 6), (4, 4)])
def test_cosine_clustering_avoids_empty_clusters_with_fewer_tags_than_clusters(
    spark, distinct, used
):
    rows = [
        (f"{n}x{scale}", tag, scale * count)
        for n in range(distinct)
        for scale in (1, 3)
        for tag, count in [("a", 1), ("b", n + 1)]
    ]
    members_df = cluster_by_cosine(
        create_small_df(spark, rows, "user_id string, tag string, n bigint"), 6
    ).members
    clusters = dict(members_df.select("user_id", "cluster").collect())
    assert len(set(clusters.values())) == used
    assert all(clusters[f"{n}x1"] == clusters[f"{n}x3"] for n in range(distinct))


def test_topics_predict_held_out_questions(spark):
    rng = random.Random(4)

    def sample_tags(interest):
        specific_tags = rng.sample([f"{interest}-{n}" for n in range(8)], 2)
        return [*specific_tags, *rng.sample([interest] * 3 + ["common"], 1)]

    interests = {
        str(asker): rng.choice(["web", "web", "data", "games", "audio"])
        for asker in range(300)
    }
    rows = [
        (asker, sample_tags(interest))
        for asker, interest in interests.items()
        for _ in range(3)
    ] + [("silent", [])]
    topics = fit_topics(
        create_small_df(spark, rows, "user_id string, tags array<string>"), 4
    )
    mixtures = dict(topics.mixes.select("user_id", "mix").collect())
    weights = {
        (topic, tag): weight for topic, weight, tag in topics.tag_weights.collect()
    }

    def predict_topic(tags):
        return max(
            range(4), key=lambda topic: math.prod(weights[topic, tag] for tag in tags)
        )

    hits = [
        predict_topic(sample_tags(interest)) == np.argmax(mixtures[asker])
        for asker, interest in interests.items()
    ]
    assert np.mean(hits) > 0.95
    assert {tags[0] for tags in topics.leading_tags(1).values()} == set(
        interests.values()
    )
    assert max(mixtures["silent"]) == pytest.approx(
        max(Counter(interests.values()).values()) / 300, abs=0.01
    )


def test_bootstrap_stability_is_higher_for_separated_clusters_than_uniform_ring(spark):
    rng = np.random.default_rng(5)
    angles = np.linspace(0, 2 * math.pi, 200, endpoint=False)
    blobs = rng.normal(size=(200, 2)) * [1, 0.01] + np.repeat(
        [[0, 0], [50, 0]], 100, axis=0
    )
    blob_scores, ring_scores = (
        bootstrap_stability(
            points(spark, vectors), 2, "point_id", k=2, resamples=12
        ).collect()
        for vectors in (blobs, np.column_stack([np.cos(angles), np.sin(angles)]))
    )
    assert [(row.n, row.min_jaccard, row.recovered_share) for row in blob_scores] == [
        (100, 1, 1)
    ] * 2
    assert all(row.mean_jaccard < 0.85 for row in ring_scores)


def test_learned_rules_are_minimal_and_isolate_small_cluster(spark):
    rows = [(float(x), float(x % 7), int(x >= 997)) for x in range(1000)]
    labelled_df = create_small_df(spark, rows, "x double, y double, cluster int")
    assert [
        rule.text(["X", "Y"]) for rule in learn_rules(labelled_df, ["x", "y"], 2)
    ] == ["X<=996", "X>996"]

    single_cluster_df = labelled_df.filter("cluster = 1")
    actual = apply_rules(
        single_cluster_df,
        learn_rules(single_cluster_df, ["x", "y"], 2),
        ["x", "y"],
        ["X", "Y"],
    )
    assert set(actual.select("rule", "predicted").collect()) == {("TRUE", 1)}


def test_pca_explained_variance_is_none_for_identical_vectors(spark):
    assert (
        PrincipalComponents.of(points(spark, [[0.1, 0.7]] * 7), 2).explained(2) is None
    )


def test_pca_projects_high_dimensional_vectors_with_large_offset(spark):
    steps = np.arange(-3.0, 4.0)
    direction = np.arange(1.0, 31.0) / np.linalg.norm(np.arange(1.0, 31.0))
    df = points(spark, 1e6 - steps[:, None] * direction)
    pca = PrincipalComponents.of(df, 30)
    projected = pca.project(df, 1).orderBy("point_id").collect()
    assert [row.pc1 for row in projected] == pytest.approx(-steps, abs=1e-7)
    assert pca.explained(1) == pytest.approx(1)


def test_metrics_handle_singleton_clusters_and_single_non_empty_cluster(spark):
    models = {2: np.array([[0.0], [99.0]]), 3: np.array([[0.0], [99.0], [10.0]])}
    df = points(spark, [[0], [0], [10]])
    assert_same_rows(
        silhouette_scores(df, models), [(2, 0, 3, 0.0), (3, 0, 2, 1.0), (3, 2, 1, 0.0)]
    )
    separation_df = separation(df, models).select("k", "cluster", "rival", "overlap")
    assert_same_rows(
        separation_df, [(2, 0, None, None), (3, 0, 2, 0.0), (3, 2, 0, 0.0)]
    )
    with TrainingSet(df, 1) as training:
        assert (
            calinski_harabasz_score(compute_totals(training, models[3]), models[3])
            == math.inf
        )


def test_silhouette_scores_are_independent_of_centroid_magnitude(spark):
    df = points(spark, [[-0.3], [-0.1], [0.1], [0.3]])
    # The inner points score 1 - 4 / 10 and the outer ones 1 - 4 / 26.
    score = (0.6 + 11 / 13) / 2
    for offset in (1.0, 1e8):
        assert_same_rows(
            silhouette_scores(df, {2: np.array([[-offset], [offset]])}),
            [(2, 0, 2, score), (2, 1, 2, score)],
        )


def test_adjusted_rand_index():
    assert adjusted_rand_index(np.array([[0, 4 * 10**12], [10**12, 0]])) == 1
    assert adjusted_rand_index(np.array([[1, 1], [1, 1]])) == -0.5
    assert (
        adjusted_rand_index(np.array([[5, 0], [0, 0]]))
        == adjusted_rand_index(np.zeros((2, 2), dtype=int))
        == 1
    )


def test_matching_is_not_greedy_and_breaks_ties_in_order():
    assert find_best_matching(np.array([[10, 9], [9, 0]])) == (1, 0)
    assert find_best_matching(np.array([[0, 0, 0], [3, 0, 0], [0, 0, 0]])) == (1, 0, 2)
