"""Arithmetic on ``array<double>`` columns.

Short sums are unrolled, which keeps them inside whole-stage code generation. The JVM does not JIT-compile methods
larger than 8,000 bytes, so unrolled expressions are many times slower for large models. Distances for those are
computed with NumPy on Arrow batches instead. Both paths produce bit-identical results.

Vector columns are passed by name, because long sums are built as SQL strings.
"""

from __future__ import annotations

from collections.abc import Sequence
from enum import Enum

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_min, arrow_udf, expr, sort_array

from segmentry.functions.kernels import squared_distances, to_matrix, to_vectors

# Measured size in bytes of the generated code per term and per distance, and the budget available in a stage.
CODEGEN_SIZE_PER_TERM = 150
CODEGEN_SIZE_PER_DISTANCE = 225
MAX_CODEGEN_SIZE = 6000
# Maximum vector widths for unrolling other sums over the coordinates.
MAX_UNROLLED_WIDTH = 20
MAX_UNROLLED_SHARES = 4


class Metric(Enum):
    """A distance metric as SQL templates: two equivalent per-coordinate terms, and a finalizer for their sum."""

    EUCLIDEAN = ("pow({0} - {1}, 2D)", "({0} - {1}) * ({0} - {1})", "sqrt({})")
    MANHATTAN = ("abs({0} - {1})", "abs({0} - {1})", "({})")

    def __init__(self, short_term: str, fast_term: str, finish: str):
        self._short_term = short_term
        self._fast_term = fast_term
        self._finish = finish

    def unrolled(
        self, left: Sequence[str], right: Sequence[str], in_projection: bool = False
    ) -> str:
        """Return SQL for the distance between two lists of scalar expressions.

        The fast form repeats each difference, and subexpression elimination is only guaranteed in a projection.
        """
        term = self._fast_term if in_projection else self._short_term
        return self._finish.format(
            " + ".join(term.format(a, b) for a, b in zip(left, right, strict=True))
        )

    def looped(self, left: str, right: str) -> str:
        """Return SQL for the distance between two arrays of any length."""
        terms = (
            f"zip_with({left}, {right}, (a, b) -> {self._short_term.format('a', 'b')})"
        )
        return self._finish.format(
            f"aggregate({terms}, 0D, (total, term) -> total + term)"
        )


def can_unroll(k: int, width: int) -> bool:
    """Return whether unrolled distances to k centroids of this width fit within the codegen budget."""
    return (
        k * (CODEGEN_SIZE_PER_DISTANCE + width * CODEGEN_SIZE_PER_TERM)
        <= MAX_CODEGEN_SIZE
    )


def double_sql(value: float) -> str:
    """Format a double as a SQL expression without losing precision."""
    return f"double('{float(value)!r}')"


def coordinates_sql(vector: str, width: int) -> list[str]:
    """Return a SQL expression for each coordinate of a vector column."""
    return [f"{vector}[{dim}]" for dim in range(width)]


def numbered_column_names(prefix: str, width: int) -> list[str]:
    """Return column names such as f0, f1, f2."""
    return [f"{prefix}{dim}" for dim in range(width)]


def unpack_vector(vector: str, names: Sequence[str]) -> list[Column]:
    """Return the coordinates of a vector as named columns."""
    return [
        expr(value).alias(name)
        for value, name in zip(coordinates_sql(vector, len(names)), names)
    ]


def vector_sum(vector: str, width: int) -> Column:
    """Return an aggregate expression that sums vectors element-wise."""
    return expr(
        f"array({', '.join(f'sum({value})' for value in coordinates_sql(vector, width))})"
    )


def shares(vector: str, width: int | None = None, whole: float = 100.0) -> Column:
    """Normalize a count vector to sum to ``whole``. Zero vectors are unchanged. Passing ``width`` is faster."""

    def share_sql(value: str, total: str) -> str:
        return f"{value} / if({total} = 0, 1D, {total}) * {double_sql(whole)}"

    if width and width <= MAX_UNROLLED_SHARES:
        values = coordinates_sql(vector, width)
        return expr(
            f"array({', '.join(share_sql(value, ' + '.join(values)) for value in values)})"
        )
    rescale_sql = f"total -> transform({vector}, part -> {share_sql('part', 'total')})"
    return expr(
        f"aggregate({vector}, 0D, (total, part) -> total + part, {rescale_sql})"
    )


def distance(
    left: str, right: str, width: int, metric: Metric = Metric.EUCLIDEAN
) -> Column:
    """Return the distance between two vector columns."""
    if width <= MAX_UNROLLED_WIDTH:
        return expr(
            metric.unrolled(coordinates_sql(left, width), coordinates_sql(right, width))
        )
    return expr(metric.looped(left, right))


def distances_to(centroids: ArrayLike, vector: str = "features") -> Column:
    """Return an array of the Euclidean distances from a vector to each centroid."""
    centroids = np.asarray(centroids, dtype=float)
    if can_unroll(*centroids.shape):
        return expr(f"array({', '.join(_distances_sql(centroids, vector))})")

    @arrow_udf("array<double>")
    def compute_distances(vectors: pa.Array) -> pa.Array:
        return to_vectors(
            np.sqrt(
                squared_distances(to_matrix(vectors, centroids.shape[1]), centroids)
            ).T
        )

    return compute_distances(vector)


def nearest(centroids: ArrayLike, vector: str = "features") -> Column:
    """Return the nearest centroid as a struct of ``distance`` and ``cluster``. Ties go to the lowest cluster ID."""
    centroids = np.asarray(centroids, dtype=float)
    if can_unroll(*centroids.shape):
        return array_min(_distance_structs(centroids, vector))
    return nearest_centroids(centroids, 1, vector)[0]


def nearest_centroids(
    centroids: ArrayLike, count: int, vector: str = "features"
) -> Column:
    """Return the ``count`` nearest centroids as an array of structs, sorted by ``distance`` and then ``cluster``."""
    centroids = np.asarray(centroids, dtype=float)
    count = min(count, len(centroids))
    if can_unroll(*centroids.shape):
        return F.slice(sort_array(_distance_structs(centroids, vector)), 1, count)

    @arrow_udf("array<struct<distance: double, cluster: int>>")
    def rank_centroids(vectors: pa.Array) -> pa.Array:
        row_indices = np.arange(len(vectors))
        all_distances = np.sqrt(
            squared_distances(to_matrix(vectors, centroids.shape[1]), centroids)
        )
        # Clamp overflowed distances to a finite value, so that infinity marks only the clusters already selected.
        remaining = np.minimum(all_distances, np.finfo(float).max)
        clusters = np.empty((len(row_indices), count), np.int32)
        for rank in range(count):
            clusters[:, rank] = remaining.argmin(axis=0)
            remaining[clusters[:, rank], row_indices] = np.inf
        distances = all_distances[clusters, row_indices[:, None]]
        structs = pa.StructArray.from_arrays(
            [distances.ravel(), clusters.ravel()], ["distance", "cluster"]
        )
        return pa.ListArray.from_arrays(
            np.arange(len(row_indices) + 1, dtype=np.int32) * count, structs
        )

    return rank_centroids(vector)


def _distances_sql(centroids: np.ndarray, vector: str) -> list[str]:
    point = coordinates_sql(vector, centroids.shape[1])
    return [
        Metric.EUCLIDEAN.unrolled(point, [double_sql(value) for value in centroid])
        for centroid in centroids
    ]


def _distance_structs(centroids: np.ndarray, vector: str) -> Column:
    structs = [
        f"named_struct('distance', {distance_sql}, 'cluster', {cluster})"
        for cluster, distance_sql in enumerate(_distances_sql(centroids, vector))
    ]
    return expr(f"array({', '.join(structs)})")
