"""End-to-end tests comparing segmentation results and saved models with brute-force references."""

from itertools import combinations, repeat

import numpy as np
import pytest

from segmentry.plans import segmentations
from tests.support import brute_force
from tests.support.compare import assert_same_rows
from tests.support.models import load_and_validate_model, read_centroids


def test_all_features_clustering(spark, data_dir, tables, tmp_path):
    actual = segmentations.users_all_features_clustering(spark, data_dir, str(tmp_path))
    users = tables.users("111111")
    labels, _ = load_and_validate_model(
        tmp_path, "111111", 5, users.column("AccountId"), users.vectors
    )
    expected = zip(
        users.column("line_no"),
        users.column("AccountId"),
        *users.vectors.T,
        labels,
        repeat(True)
    )
    assert_same_rows(actual.drop("passes"), expected)


def test_language_pair_clustering(spark, data_dir, tables, tmp_path):
    actual = segmentations.posts_language_pair_clustering(
        spark, data_dir, str(tmp_path)
    )
    expected = []
    for mask, pair in {"110": ["scala", "java"], "101": ["scala", "php"]}.items():
        user_ids, vectors = brute_force.profiles(tables.questions(), pair)
        labels, centroids = load_and_validate_model(
            tmp_path, mask, 3, user_ids, vectors
        )
        expected += zip(
            repeat(mask),
            user_ids,
            *vectors.T,
            labels,
            *centroids[labels].T,
            repeat(True)
        )
    assert_same_rows(actual.drop("passes"), expected)


def test_wide_tag_clustering(spark, data_dir, tables, tmp_path):
    actual = segmentations.wide_tag_clustering(spark, data_dir, str(tmp_path))
    vocabulary = [
        entry["tag_name"]
        for entry in sorted(
            tables.rows("tag_vocabulary"), key=lambda entry: entry["slot"]
        )
    ]
    questions = tables.questions()
    user_ids, vectors = brute_force.profiles(questions, vocabulary)
    labels, centroids = load_and_validate_model(
        tmp_path, "1" * len(vocabulary), 12, user_ids, vectors
    )
    tag_counts = [
        int(np.sum(flags))
        for flags in brute_force.flags_by_asker(questions, vocabulary).values()
    ]
    distances = brute_force.distances(vectors, centroids).min(axis=1)
    assert_same_rows(
        actual.drop("passes"),
        zip(user_ids, tag_counts, labels, distances, repeat(True)),
    )


def test_activity_language_clustering(spark, data_dir, tables, tmp_path):
    actual = segmentations.activity_language_clustering(spark, data_dir, str(tmp_path))
    users = tables.users()
    profiles = dict(zip(*brute_force.profiles(tables.questions())))
    vectors = np.hstack(
        [
            users.vectors,
            [
                profiles.get(user_id, np.zeros(3)) / 100
                for user_id in users.column("Id")
            ],
        ]
    )
    labels, _ = load_and_validate_model(
        tmp_path, "100110111", 6, users.column("AccountId"), vectors
    )
    assert_same_rows(
        actual.drop("passes"),
        zip(users.column("line_no"), *vectors.T, labels, repeat(True)),
    )


def test_mask_sweep(spark, data_dir, tables):
    expected = []
    for feature_indices in combinations(range(6), 3):
        mask = "".join(str(int(i in feature_indices)) for i in range(6))
        vectors = tables.users(mask).vectors
        centroids, passes, converged = brute_force.kmeans(
            vectors, tables.centroids("100110", 3)
        )
        costs = [
            brute_force.cost(vectors, centres)
            for centres in (centroids, vectors.mean(axis=0, keepdims=True))
        ]
        expected.append(
            (
                mask,
                len(vectors),
                passes,
                converged,
                *costs,
                max(brute_force.sizes(vectors, centroids)),
            )
        )
    assert_same_rows(segmentations.users_mask_sweep(spark, data_dir), expected)


def test_best_k(spark, data_dir, tables, tmp_path):
    users = tables.users()
    n = len(users.vectors)
    total_ss = brute_force.cost(
        users.vectors, users.vectors.mean(axis=0, keepdims=True)
    )
    models = {
        k: brute_force.kmeans(users.vectors, tables.centroids("100110", k)).centroids
        for k in range(3, 7)
    }
    within_ss = {
        k: brute_force.cost(users.vectors, centroids) for k, centroids in models.items()
    }
    scores = {
        k: ((total_ss - within_ss[k]) / (k - 1)) / (within_ss[k] / (n - k))
        for k in models
    }
    k = max(scores, key=scores.get)
    labels = brute_force.labels(users.vectors, models[k])
    expected = zip(
        users.column("line_no"),
        users.column("AccountId"),
        repeat(k),
        repeat(scores[k]),
        labels,
    )
    assert_same_rows(
        segmentations.users_best_k(spark, data_dir, str(tmp_path)), expected
    )
    assert read_centroids(tmp_path, "100110", k) == pytest.approx(models[k])


def test_text_sinks_match_fitted_language_model(spark, data_dir, tables):
    user_ids, vectors = brute_force.profiles(tables.questions())
    centroids = brute_force.kmeans(vectors, tables.centroids("language", 3)).centroids
    assignments = zip(brute_force.labels(vectors, centroids), user_ids, *vectors.T)
    assert_same_rows(segmentations.sink_assignments(spark, data_dir), assignments)
    coordinates = [(*index, value) for index, value in np.ndenumerate(centroids)]
    assert_same_rows(segmentations.sink_centroids(spark, data_dir), coordinates)
