"""Plans for individual k-means steps and the supported training strategies."""

from __future__ import annotations

from itertools import count

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from segmentry.bounded import collect_distinct_values, create_small_df
from segmentry.clustering.convergence import GainRule
from segmentry.clustering.kmeans import (
    DEFAULT_STOP,
    StopRule,
    fit,
    fit_all,
    fit_sequentially,
    compute_totals,
    compute_totals_by_model,
    compute_point_totals_by_k,
    compute_point_totals,
    shift,
)
from segmentry.clustering.labelling import assign_with_runner_up, explode_distances
from segmentry.clustering.minibatch import BATCH_FRACTION, MINIBATCH_STOP, fit_minibatch
from segmentry.clustering.seeding import (
    draw_spread_vectors,
    draw_vectors,
    rows_to_centroids,
)
from segmentry.clustering.training import ModelKey, TrainingSet
from segmentry.functions.chance import DEFAULT_SEED
from segmentry.functions.tags import LANGUAGES
from segmentry.functions.vectors import numbered_column_names, unpack_vector
from segmentry.jobs.refitting import fit_with_checkpoints, refit_yearly
from segmentry.operators.posts import questions
from segmentry.operators.profiles import tag_profiles
from segmentry.operators.users import cohort
from segmentry.plans.inputs import (
    ACTIVITY_MASK,
    ACTIVITY_WIDTH,
    ActivityDataset,
    language_centroids,
    wide_models,
    wide_points,
)
from segmentry.sources.models import write_centroids
from segmentry.sources.tables import POINT_WIDTH, Export
from segmentry.workspace import checkpoint, new_temp_path

ACTIVITY_CLUSTER_SCHEMA = "cluster int, c0 double, c1 double, c2 double, n bigint"
LANGUAGE_CLUSTER_SCHEMA = "cluster int, scala double, java double, php double"
WIDE_COORDINATE_SCHEMA = "cluster int, dim int, coordinate double, n bigint"
CONVERGENCE_SCHEMA = "passes int, converged boolean"


def seed_centroids(
    spark: SparkSession, data_dir: str, k: int = 6, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample k distinct vectors as initial centroids, deterministically for a given seed."""
    with TrainingSet(
        wide_points(Export(spark, data_dir)), POINT_WIDTH, id_column="point_id"
    ) as training:
        (sampled_rows,) = draw_vectors(training, k, seed).values()
    rows = [
        (cluster, row.point_id, round(row.weight))
        for cluster, row in enumerate(sampled_rows)
    ]
    return create_small_df(spark, rows, "cluster int, point_id bigint, n_points bigint")


def spread_seed_centroids(
    spark: SparkSession, data_dir: str, k: int = 6, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample k initial centroids, favouring well-separated ones, and report each cluster's initial size and cost."""
    with TrainingSet(
        wide_points(Export(spark, data_dir)), POINT_WIDTH, id_column="point_id"
    ) as training:
        samples = draw_spread_vectors(training, k, seed)
        totals = compute_totals(training, rows_to_centroids(samples))
    rows = zip(
        count(),
        [row.point_id for row in samples],
        totals.sizes,
        totals.costs,
        [row.features for row in samples],
    )
    seeds = create_small_df(
        spark,
        rows,
        "cluster int, point_id bigint, n bigint, cost double, centroid array<double>",
    )
    return seeds.select(
        "cluster",
        "point_id",
        "n",
        "cost",
        *unpack_vector("centroid", numbered_column_names("c", POINT_WIDTH)),
    )


def centroid_distances(spark: SparkSession, data_dir: str, k: int = 6) -> DataFrame:
    """Compute the distance from every point to every centroid, for use as features or soft labels."""
    export = Export(spark, data_dir)
    return explode_distances(wide_points(export), export.centroids("points", k)).drop(
        "user_id", "features"
    )


def nearest_centroid(spark: SparkSession, data_dir: str, k: int = 200) -> DataFrame:
    """Find each point's nearest and second-nearest centroid in a model with large k."""
    export = Export(spark, data_dir)
    return assign_with_runner_up(
        wide_points(export), export.centroids("points", k)
    ).drop("features")


def centroid_update(spark: SparkSession, data_dir: str, k: int = 6) -> DataFrame:
    """Run one k-means iteration and report the updated centroids and their shift."""
    export = Export(spark, data_dir)
    old_centroids = export.centroids("points", k)
    totals = compute_point_totals(wide_points(export), old_centroids)
    new_centroids, sizes = totals.means, totals.sizes
    delta = shift(old_centroids, new_centroids)
    rows = [
        (
            cluster,
            dim,
            sizes[cluster],
            old_centroids[cluster, dim],
            new_centroids[cluster, dim],
            delta,
            delta < DEFAULT_STOP.tolerance,
        )
        for cluster, dim in np.ndindex(old_centroids.shape)
    ]
    schema = "cluster int, dim int, n bigint, old_value double, new_value double, shift double, converged boolean"
    return create_small_df(spark, rows, schema)


def centroid_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each analyst-provided model is still converged, using its centroid shift after one iteration."""
    export = Export(spark, data_dir)
    models = wide_models(export)
    shifts = {
        k: shift(models[k], totals.means)
        for k, totals in compute_point_totals_by_k(wide_points(export), models).items()
    }
    rows = [(k, delta, delta < DEFAULT_STOP.tolerance) for k, delta in shifts.items()]
    return create_small_df(spark, rows, "k int, shift double, converged boolean")


def kmeans_fit(
    spark: SparkSession, data_dir: str, output: str | None = None, k: int = 6
) -> DataFrame:
    """Fit k-means on the valid wide vectors from the provided centroids, and write ``centroids`` and ``labels``."""
    export = Export(spark, data_dir)
    output = output or new_temp_path(spark, "kmeans")
    points = wide_points(export)
    with TrainingSet(points, POINT_WIDTH) as training:
        model = fit(training, export.centroids("points", k))
        sizes = compute_totals(training, model.centroids).sizes
    write_centroids(spark, f"{output}/centroids", "points", [model.centroids])
    model.transform(points).drop("features").write.parquet(f"{output}/labels")
    rows = [
        (cluster, dim, coordinate, sizes[cluster], model.passes, model.converged)
        for (cluster, dim), coordinate in np.ndenumerate(model.centroids)
    ]
    return create_small_df(
        spark, rows, f"{WIDE_COORDINATE_SCHEMA}, {CONVERGENCE_SCHEMA}"
    )


def kmeans_assign(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Fit an activity model from the provided centroids and assign each user to the nearest final centroid."""
    export = Export(spark, data_dir)
    points = ActivityDataset(export).points
    with TrainingSet(points, ACTIVITY_WIDTH) as training:
        model = fit(training, export.centroids(ACTIVITY_MASK, k))
    features = unpack_vector("features", numbered_column_names("f", ACTIVITY_WIDTH))
    return model.transform(points).select("line_no", "cluster", "user_id", *features)


def kmeans_sequential(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Fit an activity model using the legacy sequential update order."""
    export = Export(spark, data_dir)
    with TrainingSet(ActivityDataset(export).points, ACTIVITY_WIDTH) as training:
        model = fit_sequentially(training, export.centroids(ACTIVITY_MASK, k))
        sizes = compute_totals(training, model.centroids).sizes
    rows = [
        (
            cluster,
            *model.centroids[cluster],
            sizes[cluster],
            model.passes,
            model.converged,
        )
        for cluster in range(k)
    ]
    return create_small_df(
        spark, rows, f"{ACTIVITY_CLUSTER_SCHEMA}, {CONVERGENCE_SCHEMA}"
    )


def kmeans_k_sweep(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save one model per value of k on the same points, and report the cost curve."""
    export = Export(spark, data_dir)
    with TrainingSet(wide_points(export), POINT_WIDTH) as training:
        models = fit_all(
            training,
            {
                ModelKey(name=k): initial_centroids
                for k, initial_centroids in wide_models(export).items()
            },
        )
        totals_by_model = compute_totals_by_model(training, models)
    centroids = [model.centroids for model in models.values()]
    write_centroids(
        spark, output or new_temp_path(spark, "k-sweep"), "points", centroids
    )
    rows = [
        (
            key.name,
            models[key].passes,
            models[key].converged,
            totals.cost,
            min(totals.sizes),
            max(totals.sizes),
        )
        for key, totals in totals_by_model.items()
    ]
    return create_small_df(
        spark,
        rows,
        f"k int, {CONVERGENCE_SCHEMA}, cost double, smallest bigint, largest bigint",
    )


def kmeans_pass_log(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    k: int = 5,
    stop: StopRule = DEFAULT_STOP,
) -> DataFrame:
    """Fit on wide vectors, checkpointing and reporting each iteration. Resumes from any checkpoint in ``output``."""
    export = Export(spark, data_dir)
    output = output or new_temp_path(spark, "passes")
    with TrainingSet(wide_points(export), POINT_WIDTH) as training:
        _, iteration_log = fit_with_checkpoints(
            training, export.centroids("points", k), output, stop
        )
    shift_column = when(col("converged"), 0.0).otherwise(col("shift"))
    return iteration_log.select(
        "pass_no", "cost", "n_moved", shift_column.alias("shift")
    )


def kmeans_best_of_restarts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    k: int = 4,
    runs: int = 5,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Fit several random restarts together and save the lowest-cost model, as one run can hit a poor local minimum."""
    with TrainingSet(
        wide_points(Export(spark, data_dir)), POINT_WIDTH, id_column="point_id"
    ) as training:
        samples_by_run = draw_vectors(training, k, seed, runs)
        models = fit_all(
            training,
            {key: rows_to_centroids(rows) for key, rows in samples_by_run.items()},
        )
        totals_by_model = compute_totals_by_model(training, models)
    best_key = min(
        totals_by_model, key=lambda key: (totals_by_model[key].cost, key.name)
    )
    write_centroids(
        spark,
        output or new_temp_path(spark, "best-run"),
        "points",
        [models[best_key].centroids],
    )
    rows = [
        (
            key.name,
            cluster,
            samples_by_run[key][cluster].point_id,
            size,
            models[key].passes,
            totals.cost,
            key == best_key,
        )
        for key, totals in totals_by_model.items()
        for cluster, size in enumerate(totals.sizes)
    ]
    schema = "run int, cluster int, start_point_id bigint, n bigint, passes int, cost double, best boolean"
    return create_small_df(spark, rows, schema)


def kmeans_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit language segments, weighting each asker by their question count."""
    export = Export(spark, data_dir)
    count_aggs = [
        F.sum("n_owners").alias("n_owners"),
        F.sum("n_questions").alias("n_questions"),
    ]
    askers = tag_profiles(questions(export.table("posts_dump"))).withColumn(
        "n_owners", lit(1)
    )
    profiles = checkpoint(askers.groupBy("features").agg(*count_aggs))
    with TrainingSet(profiles, len(LANGUAGES), weight_column="n_questions") as training:
        model = fit(training, language_centroids(export))
    clusters = model.transform(profiles).groupBy("cluster").agg(*count_aggs)
    counts_by_cluster = {cluster: counts for cluster, *counts in clusters.collect()}
    rows = [
        (
            cluster,
            *centroid,
            *counts_by_cluster.get(cluster, (0, 0)),
            model.passes,
            model.converged,
        )
        for cluster, centroid in enumerate(model.centroids)
    ]
    return create_small_df(
        spark,
        rows,
        f"{LANGUAGE_CLUSTER_SCHEMA}, n_owners bigint, n_questions bigint, {CONVERGENCE_SCHEMA}",
    )


def kmeans_per_cohort(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Fit one activity model per sign-up year, so new users are not compared with long-standing ones."""
    export = Export(spark, data_dir)
    points = ActivityDataset(export, created="CreationDate").points.withColumn(
        "cohort", cohort(col("created"))
    )
    cohorts = collect_distinct_values(points, "cohort")
    with TrainingSet(
        points, ACTIVITY_WIDTH, group_column="cohort", groups=cohorts
    ) as training:
        models = fit_all(
            training,
            dict.fromkeys(map(ModelKey, cohorts), export.centroids(ACTIVITY_MASK, k)),
        )
        totals_by_model = compute_totals_by_model(training, models)
    rows = [
        (
            key.group,
            cluster,
            *model.centroids[cluster],
            size,
            model.passes,
            model.converged,
        )
        for key, model in models.items()
        for cluster, size in enumerate(totals_by_model[key].sizes)
    ]
    return create_small_df(
        spark, rows, f"cohort int, {ACTIVITY_CLUSTER_SCHEMA}, {CONVERGENCE_SCHEMA}"
    )


def kmeans_rolling_refit(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Refit and save language segments for each year, warm-starting from the previous model."""
    export = Export(spark, data_dir)
    output = output or new_temp_path(spark, "yearly-models")
    yearly_fits = refit_yearly(
        export.table("posts_dump"), language_centroids(export), output
    )
    rows = [
        (year, cluster, *model.centroids[cluster], size, model.passes)
        for year, model, totals in yearly_fits
        for cluster, size in enumerate(totals.sizes)
    ]
    return create_small_df(
        spark, rows, f"year int, {LANGUAGE_CLUSTER_SCHEMA}, n bigint, passes int"
    )


def kmeans_minibatch(
    spark: SparkSession,
    data_dir: str,
    k: int = 5,
    batch_share: float = BATCH_FRACTION,
    stop: GainRule = MINIBATCH_STOP,
) -> DataFrame:
    """Fit mini-batch k-means with sampling fraction ``batch_share``, then evaluate on all points."""
    export = Export(spark, data_dir)
    points = wide_points(export)
    centroids = fit_minibatch(
        points, POINT_WIDTH, export.centroids("points", k), batch_share, stop
    ).centroids
    totals = compute_point_totals(points, centroids)
    rows = [
        (cluster, dim, coordinate, totals.sizes[cluster], totals.cost)
        for (cluster, dim), coordinate in np.ndenumerate(centroids)
    ]
    return create_small_df(spark, rows, f"{WIDE_COORDINATE_SCHEMA}, cost double")
