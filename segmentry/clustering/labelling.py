"""Nearest-centroid assignment. Models are embedded in the query plan as literals, so no join or shuffle is needed."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import cache, reduce
from itertools import islice

import numpy as np
from numpy.typing import ArrayLike
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    expr,
    get,
    inline,
    lit,
    posexplode,
    posexplode_outer,
)

from segmentry.bounded import nested_literal
from segmentry.functions.masks import ModelName
from segmentry.functions.vectors import (
    Metric,
    coordinates_sql,
    distances_to,
    double_sql,
    can_unroll,
    nearest,
    nearest_centroids,
    numbered_column_names,
)
from segmentry.operators.columns import with_columns_evaluated_once


def assign_clusters(points: DataFrame, centroids: ArrayLike) -> DataFrame:
    """Add each point's nearest ``cluster`` and its Euclidean ``distance``. Ties resolve to the lowest index."""
    nearest_df = with_columns_evaluated_once(points, {"_nearest": nearest(centroids)})
    return nearest_df.selectExpr("*", "_nearest.cluster", "_nearest.distance").drop(
        "_nearest"
    )


def assign_each_k(points: DataFrame, models: Mapping[int, ArrayLike]) -> DataFrame:
    """Assign clusters for multiple models at once, returning one row per point and model with the model's ``k``."""
    centroids = [np.asarray(model, dtype=float) for model in models.values()]
    if not all(can_unroll(*model.shape) for model in centroids):
        nearest_df = points.select(
            "*", posexplode(array(*map(nearest, centroids))).alias("model", "_nearest")
        )
        labelled_df = nearest_df.select("*", "_nearest.*")
    else:
        candidate_models = models_literal([list(enumerate(centroids))])[0]
        labelled_df = assign_candidate_models(
            points,
            coordinates_sql("features", centroids[0].shape[1]),
            candidate_models,
            max(models),
        )
    k = lit(list(models))[col("model")]
    return labelled_df.select(*points.columns, k.alias("k"), "cluster", "distance")


def assign_by_mask(
    points: DataFrame, models: Mapping[ModelName, np.ndarray]
) -> DataFrame:
    """Return one row per point and model matching its ``mask``, with the ``model`` index, ``cluster`` and ``distance``.

    Models small enough to unroll share one scan per vector width. Larger models share one scan per mask.
    """
    scan_groups = defaultdict(lambda: defaultdict(list))
    for index, ((mask, _), centroids) in enumerate(models.items()):
        scan_groups[centroids.shape[1] if can_unroll(*centroids.shape) else mask][
            mask
        ].append((index, centroids))
    labelled_dfs = []
    for by_mask in scan_groups.values():
        matching_df = points.filter(col("mask").isin(*by_mask))
        k, width = max(
            centroids.shape
            for mask_models in by_mask.values()
            for _, centroids in mask_models
        )
        if can_unroll(k, width):
            candidate_models = models_literal(list(by_mask.values()))[
                array_position(lit(list(by_mask)), col("mask")) - 1
            ]
            labelled_dfs.append(
                assign_candidate_models(
                    matching_df, coordinates_sql("features", width), candidate_models, k
                )
            )
        else:
            (mask_models,) = by_mask.values()
            assignments = [
                nearest(centroids).withField("model", lit(index))
                for index, centroids in mask_models
            ]
            labelled_dfs.append(matching_df.select("*", inline(array(*assignments))))
    return reduce(
        DataFrame.union,
        [
            df.select(*points.columns, "model", "cluster", "distance")
            for df in labelled_dfs
        ],
    )


def assign_with_runner_up(points: DataFrame, centroids: ArrayLike) -> DataFrame:
    """Assign clusters and add ``second_cluster`` and ``second_distance`` to indicate assignment confidence."""
    first = col("_nearest")[0]
    second = get("_nearest", 1)
    return with_columns_evaluated_once(
        points, {"_nearest": nearest_centroids(centroids, 2)}
    ).select(
        *points.columns,
        first["cluster"].alias("cluster"),
        first["distance"].alias("distance"),
        second["cluster"].alias("second_cluster"),
        second["distance"].alias("second_distance"),
    )


def explode_distances(points: DataFrame, centroids: ArrayLike) -> DataFrame:
    """Return one row per point and ``cluster``, with the ``distance`` and a flag for the ``nearest`` cluster."""
    distances_df = with_columns_evaluated_once(
        points, {"_distances": distances_to(centroids)}
    )
    nearest_df = distances_df.withColumn(
        "_nearest", expr("array_position(_distances, array_min(_distances)) - 1")
    )
    exploded_df = nearest_df.select(
        *points.columns,
        "_nearest",
        posexplode_outer("_distances").alias("cluster", "distance"),
    )
    return exploded_df.withColumn("nearest", col("cluster") == col("_nearest")).drop(
        "_nearest"
    )


def models_literal(groups: Sequence[Sequence[tuple[int, np.ndarray]]]) -> Column:
    """Encode groups of indexed models as one literal. Each row selects its group for ``assign_candidate_models``.

    Smaller models are padded by repeating their centroids. Ties resolve to the lowest index, so padding is never chosen.
    """
    max_size = max(centroids.size for models in groups for _, centroids in models)
    padded_groups = [
        [
            {"model": index, "centroids": np.resize(centroids, max_size).tolist()}
            for index, centroids in models
        ]
        for models in groups
    ]
    return nested_literal(
        padded_groups, "array<array<struct<model: int, centroids: array<double>>>>"
    )


def assign_candidate_models(
    points: DataFrame,
    values: Sequence[str],
    candidate_models: Column,
    k: int,
    metric: Metric = Metric.EUCLIDEAN,
    tie: float = 0.0,
) -> DataFrame:
    """Return one row per point and candidate model, with ``model``, flat ``centroids``, ``cluster`` and ``distance``.

    ``values`` are SQL expressions for the point's coordinates. Distances within ``tie`` of the minimum count as tied.
    Centroids are passed as data rather than inlined as constants, so the generated code does not grow with the number
    of models and is compiled once for all iterations of a fit.
    """
    exploded_df = points.select("*", inline(candidate_models))
    return exploded_df.selectExpr("*", *_nearest_sql(tuple(values), k, metric, tie))


@cache
def _nearest_sql(
    values: tuple[str, ...], k: int, metric: Metric, tie: float
) -> list[str]:
    width = len(values)
    tie_threshold = f"distance + {tie!r}D"
    if not can_unroll(k, width):
        distance_expr = metric.looped(
            f"array({', '.join(values)})",
            f"slice(centroids, place * {width} + 1, {width})",
        )
        return [
            f"transform(sequence(0, {k - 1}), place -> {distance_expr}) AS _distances",
            "array_min(_distances) AS distance",
            f"int(array_position(transform(_distances, other -> other <= {tie_threshold}), true)) - 1 AS cluster",
        ]
    centroid_coords = iter(coordinates_sql("centroids", k * width))
    names = numbered_column_names("_distance", k)
    when_clauses = " ".join(
        f"WHEN {name} <= {tie_threshold} THEN {cluster}"
        for cluster, name in enumerate(names)
    )
    return [
        *(
            f"{metric.unrolled(values, list(islice(centroid_coords, width)), in_projection=True)} AS {name}"
            for name in names
        ),
        f"least({', '.join(names)}, {double_sql(math.inf)}) AS distance",
        f"CASE {when_clauses} END AS cluster",
    ]
