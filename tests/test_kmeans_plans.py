"""Tests comparing the k-means plans with brute-force fits of the same export."""

from collections import Counter

import numpy as np
import pytest

from segmentry import StopRule
from segmentry.plans import kmeans
from segmentry.sources.tables import StartCentroids
from tests.support import brute_force
from tests.support.compare import assert_same_rows


def load_initial_centroids(spark, path, k):
    (feature_set,) = spark.read.parquet(str(path)).select("feature_set").first()
    return StartCentroids(spark, str(path))(feature_set, k)


def test_seed_centroids_are_distinct_vectors(spark, data_dir, tables):
    ids, vectors = tables.points()
    seed_rows = kmeans.seed_centroids(spark, data_dir).collect()
    assert [row.cluster for row in seed_rows] == list(range(6))
    assert len({row.point_id for row in seed_rows}) == 6
    for row in seed_rows:
        matching_indices = np.flatnonzero(
            (vectors == vectors[ids.index(row.point_id)]).all(axis=1)
        )
        assert (row.point_id, row.n_points) == (
            ids[matching_indices[0]],
            len(matching_indices),
        )


def test_spread_seeding_cost_is_below_median_uniform_seeding_cost(
    spark, data_dir, tables
):
    ids, vectors = tables.points()
    seed_rows = kmeans.spread_seed_centroids(spark, data_dir).collect()
    seeds = vectors[[ids.index(row.point_id) for row in seed_rows]]
    assert len(np.unique(seeds, axis=0)) == 6
    assert [list(row[4:]) for row in seed_rows] == seeds.tolist()
    assert [row.n for row in seed_rows] == brute_force.sizes(vectors, seeds)
    assert sum(row.cost for row in seed_rows) == pytest.approx(
        brute_force.cost(vectors, seeds)
    )

    distinct_vectors = np.unique(vectors, axis=0)
    rng = np.random.default_rng(0)
    uniform_costs = [
        brute_force.cost(vectors, rng.choice(distinct_vectors, 6, replace=False))
        for _ in range(40)
    ]
    assert brute_force.cost(vectors, seeds) < np.median(uniform_costs)


def test_fit_returns_and_stores_the_final_model(spark, data_dir, tables, tmp_path):
    ids, vectors = tables.points()
    centroids, passes, converged = brute_force.kmeans(
        vectors, tables.centroids("points", 6)
    )
    sizes = brute_force.sizes(vectors, centroids)
    expected = [
        (cluster, dim, x, sizes[cluster], passes, converged)
        for (cluster, dim), x in np.ndenumerate(centroids)
    ]
    assert_same_rows(kmeans.kmeans_fit(spark, data_dir, str(tmp_path)), expected)
    assert load_initial_centroids(spark, tmp_path / "centroids", 6) == pytest.approx(
        centroids
    )
    labels_df = spark.read.parquet(f"{tmp_path}/labels").select("point_id", "cluster")
    assert_same_rows(labels_df, zip(ids, brute_force.labels(vectors, centroids)))


def test_assign_uses_final_centroids(spark, data_dir, tables):
    users = tables.users()
    centroids = brute_force.kmeans(
        users.vectors, tables.centroids("100110", 3)
    ).centroids
    labels = brute_force.labels(users.vectors, centroids)
    expected = zip(
        users.column("line_no"), labels, users.column("AccountId"), *users.vectors.T
    )
    assert_same_rows(kmeans.kmeans_assign(spark, data_dir), expected)


def test_sequential_fit(spark, data_dir, tables):
    vectors = tables.users().vectors
    centroids, passes, converged = brute_force.kmeans(
        vectors, tables.centroids("100110", 3), sequential=True
    )
    sizes = brute_force.sizes(vectors, centroids)
    expected = [
        (cluster, *centroids[cluster], sizes[cluster], passes, converged)
        for cluster in range(3)
    ]
    assert_same_rows(kmeans.kmeans_sequential(spark, data_dir), expected)


def test_k_sweep_matches_separate_fits(spark, data_dir, tables, tmp_path):
    _, vectors = tables.points()
    actual_df = kmeans.kmeans_k_sweep(spark, data_dir, f"{tmp_path}/models")
    expected = []
    for k in range(3, 7):
        centroids, passes, converged = brute_force.kmeans(
            vectors, tables.centroids("points", k)
        )
        sizes = brute_force.sizes(vectors, centroids)
        expected.append(
            (
                k,
                passes,
                converged,
                brute_force.cost(vectors, centroids),
                min(sizes),
                max(sizes),
            )
        )
        assert load_initial_centroids(spark, tmp_path / "models", k) == pytest.approx(
            centroids
        )
    assert_same_rows(actual_df, expected)


def test_pass_log_resumes_after_early_stop_and_partial_write(
    spark, data_dir, tables, tmp_path
):
    assert (
        kmeans.kmeans_pass_log(
            spark, data_dir, str(tmp_path), stop=StopRule(max_passes=1)
        ).count()
        == 1
    )
    partial_write_dir = tmp_path / "00000002-pass-2"
    partial_write_dir.mkdir()
    # Simulate a partial write with a deliberately corrupt Parquet file.
    (partial_write_dir / "part-00000.parquet").write_text("PAR1")
    expected = brute_force.pass_log(tables.points()[1], tables.centroids("points", 5))
    assert_same_rows(kmeans.kmeans_pass_log(spark, data_dir, str(tmp_path)), expected)
    assert_same_rows(kmeans.kmeans_pass_log(spark, data_dir, str(tmp_path)), expected)


def test_restarts_match_brute_force_from_same_initial_centroids(
    spark, data_dir, tables, tmp_path
):
    ids, vectors = tables.points()
    actual_rows = sorted(
        kmeans.kmeans_best_of_restarts(spark, data_dir, f"{tmp_path}/best").collect()
    )
    seed_ids_by_run = [
        tuple(row.start_point_id for row in actual_rows if row.run == run)
        for run in range(5)
    ]
    assert len(set(seed_ids_by_run)) == 5
    models = [
        brute_force.kmeans(
            vectors, vectors[[ids.index(point_id) for point_id in seed_ids]]
        )
        for seed_ids in seed_ids_by_run
    ]
    costs = [brute_force.cost(vectors, model.centroids) for model in models]
    best_run = min(actual_rows, key=lambda row: (row.cost, row.run)).run
    expected = [
        (
            run,
            cluster,
            seed_ids_by_run[run][cluster],
            size,
            model.passes,
            costs[run],
            run == best_run,
        )
        for run, model in enumerate(models)
        for cluster, size in enumerate(brute_force.sizes(vectors, model.centroids))
    ]
    assert_same_rows(actual_rows, expected)
    assert load_initial_centroids(spark, tmp_path / "best", 4) == pytest.approx(
        models[best_run].centroids
    )


def test_weighted_fit(spark, data_dir, tables):
    questions = tables.questions()
    askers, vectors = brute_force.profiles(questions)
    question_counts = Counter(question["OwnerUserId"] for question in questions)
    weights = np.array([question_counts[asker] for asker in askers])
    centroids, passes, converged = brute_force.kmeans(
        vectors, tables.centroids("language", 3), weights=weights
    )
    labels = brute_force.labels(vectors, centroids)
    expected = [
        (
            cluster,
            *centroid,
            (labels == cluster).sum(),
            weights[labels == cluster].sum(),
            passes,
            converged,
        )
        for cluster, centroid in enumerate(centroids)
    ]
    assert_same_rows(kmeans.kmeans_weighted(spark, data_dir), expected)


def test_each_cohort_is_fitted_independently(spark, data_dir, tables):
    users = tables.users()
    cohorts = np.array(
        [
            getattr(brute_force.parse_date(text or ""), "year", -1)
            for text in users.column("CreationDate")
        ]
    )
    expected = []
    for cohort in set(cohorts):
        vectors = users.vectors[cohorts == cohort]
        centroids, passes, converged = brute_force.kmeans(
            vectors, tables.centroids("100110", 3)
        )
        sizes = brute_force.sizes(vectors, centroids)
        expected += [
            (cohort, cluster, *centroids[cluster], sizes[cluster], passes, converged)
            for cluster in range(3)
        ]
    assert_same_rows(kmeans.kmeans_per_cohort(spark, data_dir), expected)


def test_rolling_refit_warm_starts_from_previous_year(
    spark, data_dir, tables, tmp_path
):
    dated_posts = [
        (created_date.year, post)
        for post in tables.questions()
        if (created_date := brute_force.parse_date(post.get("CreationDate", "")))
    ]
    actual_df = kmeans.kmeans_rolling_refit(spark, data_dir, str(tmp_path))
    expected = []
    centroids = tables.centroids("language", 3)
    for year in sorted({year for year, _ in dated_posts}):
        _, vectors = brute_force.profiles(
            post for post_year, post in dated_posts if post_year <= year
        )
        centroids, passes, _ = brute_force.kmeans(vectors, centroids, tie=1e-9)
        sizes = brute_force.sizes(vectors, centroids, tie=1e-9)
        expected += [
            (year, cluster, *centroids[cluster], sizes[cluster], passes)
            for cluster in range(3)
        ]
        assert load_initial_centroids(spark, tmp_path / str(year), 3) == pytest.approx(
            centroids
        )
    assert_same_rows(actual_df, expected)


def test_minibatch_cost_is_close_to_full_batch_cost(spark, data_dir, tables):
    _, vectors = tables.points()
    actual_rows = sorted(kmeans.kmeans_minibatch(spark, data_dir).collect())
    centroids = np.reshape([row.coordinate for row in actual_rows], (5, 16))
    assert [row.n for row in actual_rows[::16]] == brute_force.sizes(vectors, centroids)
    assert actual_rows[0].cost == pytest.approx(brute_force.cost(vectors, centroids))
    full_batch_centroids = brute_force.kmeans(
        vectors, tables.centroids("points", 5)
    ).centroids
    assert actual_rows[0].cost <= 1.25 * brute_force.cost(vectors, full_batch_centroids)
