"""Evaluate and compare segmentations."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from segmentry.bounded import create_small_df
from segmentry.clustering.comparison import (
    adjusted_rand_index,
    find_best_matching,
    contingency_tables,
)
from segmentry.clustering.evaluation import separation, silhouette_scores
from segmentry.clustering.stability import bootstrap_stability
from segmentry.functions.vectors import numbered_column_names, unpack_vector
from segmentry.jobs.segmentation import ACTIVITY_KS, ACTIVITY_MASKS, model_names
from segmentry.operators.scaling import fit_spaces
from segmentry.operators.users import user_features
from segmentry.plans.inputs import (
    ACTIVITY_K,
    ACTIVITY_WIDTH,
    ActivityDataset,
    wide_models,
    wide_points,
)
from segmentry.sources.layouts import ModelName
from segmentry.sources.tables import Export
from segmentry.workspace import checkpoint


def cluster_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the silhouette score of the wide vectors for each cluster of the analysts' models."""
    export = Export(spark, data_dir)
    return silhouette_scores(wide_points(export), wide_models(export))


def cluster_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each cluster of the analysts' models with the one it overlaps most, to identify merge candidates."""
    export = Export(spark, data_dir)
    return separation(wide_points(export), wide_models(export))


def model_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the adjusted Rand index for each pair of the analysts' eight activity segmentations."""
    tables = _build_contingency_tables(
        Export(spark, data_dir), sorted(model_names(ACTIVITY_MASKS, ACTIVITY_KS))
    )
    rows = [
        (*a, *b, table.sum(), adjusted_rand_index(table))
        for (a, b), table in tables.items()
    ]
    return create_small_df(
        spark,
        rows,
        "mask_a string, k_a int, mask_b string, k_b int, n bigint, adjusted_rand double",
    )


def cluster_label_matching(spark: SparkSession, data_dir: str, k: int = 6) -> DataFrame:
    """Match the clusters of the two activity masks one-to-one, since labels are not comparable across models."""
    (table,) = _build_contingency_tables(
        Export(spark, data_dir), model_names(ACTIVITY_MASKS, [k])
    ).values()
    matching = find_best_matching(table)
    rows = [(a, b, n, matching[a] == b) for (a, b), n in np.ndenumerate(table)]
    return create_small_df(
        spark, rows, "cluster_a int, cluster_b int, n bigint, matched boolean"
    )


def cluster_stability(
    spark: SparkSession, data_dir: str, k: int = ACTIVITY_K, resamples: int = 20
) -> DataFrame:
    """Measure the stability of each activity segment by refitting on bootstrap resamples of the users."""
    report = bootstrap_stability(
        ActivityDataset(Export(spark, data_dir)).points,
        ACTIVITY_WIDTH,
        "line_no",
        k,
        resamples,
    )
    return report.select(
        "*", *unpack_vector("centroid", numbered_column_names("c", ACTIVITY_WIDTH))
    ).drop("centroid")


def _build_contingency_tables(
    export: Export, names: Sequence[ModelName]
) -> dict[tuple[ModelName, ModelName], np.ndarray]:
    users = checkpoint(
        user_features(export.table("users_dump"), *ACTIVITY_MASKS, on_error="drop")
    )
    models = {name: export.centroids(*name) for name in names}
    return contingency_tables(users, fit_spaces(users, ACTIVITY_MASKS), models)
