"""Plans for segmenting an export end to end, and for saving, loading and applying the models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, lit, posexplode

from segmentry.bounded import create_small_df
from segmentry.clustering.evaluation import (
    total_sum_of_squares,
    calinski_harabasz_score,
)
from segmentry.clustering.kmeans import fit_all, compute_totals_by_model
from segmentry.clustering.training import ModelKey, TrainingSet
from segmentry.functions.masks import mask_combinations
from segmentry.functions.vectors import numbered_column_names, unpack_vector
from segmentry.jobs.loading import import_text_models
from segmentry.jobs.scoring import score_feed
from segmentry.jobs.segmentation import (
    ACTIVITY_KS,
    ACTIVITY_MASKS,
    ALL_LANGUAGES,
    FitOptions,
    build_activity_points,
    build_combined_points,
    fit_and_save,
    build_interest_points,
    model_names,
    flat_assignment_columns,
    save_models,
)
from segmentry.operators.users import ALL_FEATURES, FEATURES
from segmentry.plans.inputs import (
    ACTIVITY_MASK,
    ACTIVITY_WIDTH,
    ActivityDataset,
    language_centroids,
    standard_model,
)
from segmentry.sources.layouts import TextLayout
from segmentry.sources.tables import Export
from segmentry.workspace import new_temp_path

# Feature masks for Scala vs. Java and Scala vs. PHP.
LANGUAGE_PAIRS = ("110", "101")


def users_all_features_clustering(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    mask: str = ALL_FEATURES,
    k: int = 5,
) -> DataFrame:
    """Segment users on the activity features selected by ``mask`` (all six by default), and save the model."""
    points = build_activity_points(Export(spark, data_dir).table("users_dump"), [mask])
    features = unpack_vector("features", numbered_column_names("f", mask.count("1")))
    return _fit_and_assign(points, [mask], k, output).select(
        "line_no", "user_id", *features, "cluster", "passes", "converged"
    )


def posts_language_pair_clustering(
    spark: SparkSession, data_dir: str, output: str | None = None, k: int = 3
) -> DataFrame:
    """Segment askers on each language pair, and save both models."""
    points = build_interest_points(
        Export(spark, data_dir).table("posts_dump"), LANGUAGE_PAIRS
    )
    assignments = _fit_and_assign(points, LANGUAGE_PAIRS, k, output)
    return assignments.select(
        "mask", "user_id", *flat_assignment_columns(2), "passes", "converged"
    )


def wide_tag_clustering(
    spark: SparkSession, data_dir: str, output: str | None = None, k: int = 12
) -> DataFrame:
    """Segment askers on the export's full tag vocabulary, and save the model with coordinates in slot order."""
    export = Export(spark, data_dir)
    vocabulary = export.vocabulary()
    masks = ["1" * len(vocabulary)]
    assignments = _fit_and_assign(
        build_interest_points(export.table("posts_dump"), masks, vocabulary),
        masks,
        k,
        output,
    )
    hit_count = aggregate("counts", lit(0.0), lambda total, count: total + count).cast(
        "bigint"
    )
    return assignments.select(
        "user_id",
        hit_count.alias("n_hits"),
        "cluster",
        "distance",
        "passes",
        "converged",
    )


def activity_language_clustering(
    spark: SparkSession, data_dir: str, output: str | None = None, k: int = 6
) -> DataFrame:
    """Segment users on combined activity and language interest features, and save the model."""
    export = Export(spark, data_dir)
    points = build_combined_points(
        export.table("users_dump"), export.table("posts_dump"), ACTIVITY_MASK
    )
    mask = ACTIVITY_MASK + ALL_LANGUAGES
    features = unpack_vector("features", numbered_column_names("f", mask.count("1")))
    return _fit_and_assign(points, [mask], k, output).select(
        "line_no", *features, "cluster", "passes", "converged"
    )


def users_mask_sweep(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Fit a model for each combination of three activity features to compare cluster separation and balance."""
    export = Export(spark, data_dir)
    masks = mask_combinations(ACTIVITY_WIDTH, len(FEATURES))
    points = build_activity_points(export.table("users_dump"), masks)
    with TrainingSet(
        points, ACTIVITY_WIDTH, group_column="mask", groups=masks
    ) as training:
        models = fit_all(
            training,
            dict.fromkeys(map(ModelKey, masks), export.centroids(ACTIVITY_MASK, k)),
        )
        model_totals = compute_totals_by_model(training, models).values()
    rows = []
    for mask, model, totals in zip(masks, models.values(), model_totals):
        costs = totals.cost, total_sum_of_squares(totals, model.centroids)
        rows.append(
            (
                mask,
                sum(totals.sizes),
                model.passes,
                model.converged,
                *costs,
                max(totals.sizes),
            )
        )
    schema = "mask string, n bigint, passes int, converged boolean, cost double, total_cost double, largest bigint"
    return create_small_df(spark, rows, schema)


def users_best_k(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Select k by Calinski-Harabasz score, then label all users with the best activity model and save it."""
    export = Export(spark, data_dir)
    points = ActivityDataset(export).points
    with TrainingSet(points, ACTIVITY_WIDTH) as training:
        models = fit_all(
            training,
            {ModelKey(name=k): export.centroids(ACTIVITY_MASK, k) for k in ACTIVITY_KS},
        )
        totals_by_model = compute_totals_by_model(training, models)
    scores = {
        key: calinski_harabasz_score(totals, models[key].centroids)
        for key, totals in totals_by_model.items()
    }
    best_key = max(scores, key=scores.get)
    assignments = (
        models[best_key]
        .transform(points)
        .withColumns({"k": lit(best_key.name), "score": lit(scores[best_key])})
    )
    layout = TextLayout(spark, output or new_temp_path(spark, "best-k"))
    layout.save(ACTIVITY_MASK, best_key.name, assignments, models[best_key].centroids)
    return assignments.select("line_no", "user_id", "k", "score", "cluster")


def users_scoring(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save the standard activity model with its scaling parameters, and score the users feed with the saved model."""
    export = Export(spark, data_dir)
    output = output or new_temp_path(spark, "scoring")
    standard_model(export).save(spark, f"{output}/model")
    return score_feed(export.table("users_feed"), f"{output}/model", f"{output}/scores")


def saved_models_import(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save the eight analyst-provided activity models as text, then import the files into one typed table."""
    output = output or new_temp_path(spark, "import")
    _save_start_models(Export(spark, data_dir), f"{output}/text")
    imported = import_text_models(spark, f"{output}/text", f"{output}/table")
    return imported.select(
        "mask", "k", "user_id", *flat_assignment_columns(ACTIVITY_WIDTH)
    )


def sink_layout(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save the eight analyst-provided activity models as text, and count the assignment rows written per model."""
    layout = _save_start_models(
        Export(spark, data_dir), output or new_temp_path(spark, "models")
    )
    return (
        layout.read_assignments().groupBy("mask", "k").agg(F.count("*").alias("n_rows"))
    )


def sink_assignments(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit language segments from analyst-provided centroids, save them as text, and read back the assignments."""
    assignments = _save_language_model(
        Export(spark, data_dir), output
    ).read_assignments()
    return assignments.select(
        "cluster",
        "user_id",
        *unpack_vector("features", numbered_column_names("f", len(ALL_LANGUAGES))),
    )


def sink_centroids(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit language segments from analyst-provided centroids, save them as text, and read back the fitted centroids."""
    centroids = _save_language_model(Export(spark, data_dir), output).read_centroids()
    return centroids.select("cluster", posexplode("centroid").alias("dim", "value"))


def _fit_and_assign(
    points: DataFrame, masks: Sequence[str], k: int, output: str | None
) -> DataFrame:
    layout = TextLayout(
        points.sparkSession, output or new_temp_path(points.sparkSession, "segments")
    )
    return fit_and_save(
        points, layout.pending(model_names(masks, [k])), layout
    ).assignments()


def _save_language_model(export: Export, output: str | None) -> TextLayout:
    layout = TextLayout(
        export.spark, output or new_temp_path(export.spark, "languages")
    )
    initial_centroids = language_centroids(export)
    pending = layout.pending([(ALL_LANGUAGES, len(initial_centroids))])
    points = build_interest_points(export.table("posts_dump"), [ALL_LANGUAGES])
    fit_and_save(
        points, pending, layout, FitOptions(starts=lambda mask, k: initial_centroids)
    )
    return layout


def _save_start_models(export: Export, base_path: str) -> TextLayout:
    layout = TextLayout(export.spark, base_path)
    pending = layout.pending(model_names(ACTIVITY_MASKS, ACTIVITY_KS))
    points = build_activity_points(export.table("users_dump"), ACTIVITY_MASKS)
    save_models(points, {name: export.centroids(*name) for name in pending}, layout)
    return layout
