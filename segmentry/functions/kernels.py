"""NumPy kernels that run inside Spark tasks, on one Arrow batch of vectors at a time."""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Serialise these functions with the task closure, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_SCORES_PER_CHUNK = 1 << 18
# A ranking is accepted if the squared distances it compares are at least this multiple of its rounding error.
ROUNDING_ERROR_MARGIN = 4000


def to_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert an Arrow column of equal-length vectors to a matrix with one row per vector."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), width)


def to_vectors(matrix: np.ndarray) -> pa.Array:
    """Convert the rows of a matrix to an Arrow list array."""
    num_rows, width = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(num_rows + 1, dtype=np.int32) * width, matrix.ravel()
    )


def squared_distances(
    vectors: np.ndarray, centres: np.ndarray, scales: np.ndarray | None = None
) -> np.ndarray:
    """Return a (centres, vectors) matrix of squared distances, scaling each term by ``scales[centre, dim]`` if given.

    Terms are summed left to right to match the SQL expression, so results are bit-identical and ties break
    the same way. A matrix product would not guarantee this.
    """
    coordinates = np.ascontiguousarray(vectors.T)
    totals = np.zeros((len(centres), len(vectors)))
    term = np.empty(len(vectors))
    for (centre, dim), value in np.ndenumerate(centres):
        np.subtract(coordinates[dim], value, out=term)
        term *= term
        if scales is not None:
            term *= scales[centre, dim]
        totals[centre] += term
    return totals


def argmin_with_tolerance(
    distances: np.ndarray, tolerance: float = 0.0
) -> tuple[np.ndarray, np.ndarray]:
    """For each column, return the index of the first row within ``tolerance`` of the minimum, and the minimum."""
    min_distances = distances.min(axis=0)
    return (distances <= min_distances + tolerance).argmax(axis=0), min_distances


def nearest_centres(
    vectors: np.ndarray, centres: np.ndarray, tolerance: float = 0.0
) -> tuple[np.ndarray, np.ndarray]:
    """Return each vector's nearest centre and Euclidean distance to it. Ties resolve to the lowest index."""
    return argmin_with_tolerance(
        np.sqrt(squared_distances(vectors, centres)), tolerance
    )


def cluster_totals(
    vectors: np.ndarray,
    weights: np.ndarray,
    centres: np.ndarray,
    tolerance: float = 0.0,
) -> np.ndarray:
    """Return one row per centre with the total weight, cost and coordinate sums of its assigned vectors."""
    labels, distances = nearest_centres(vectors, centres, tolerance)
    return totals_by_label(
        labels, weights, [1.0, distances * distances, *vectors.T], len(centres)
    )


def totals_by_label(
    labels: np.ndarray, weights: np.ndarray, measures: list, k: int
) -> np.ndarray:
    """Return one row per label with the weighted sum of each measure."""
    return np.column_stack(
        [np.bincount(labels, weights * measure, k) for measure in measures]
    )


def weighted_moments(
    vectors: np.ndarray, weights: np.ndarray, origin: np.ndarray
) -> np.ndarray:
    """Return the weighted Gram matrix of (1, vector - origin), which holds total weight, sums and second moments."""
    augmented = np.column_stack([np.ones(len(vectors)), vectors - origin])
    return (augmented.T * weights) @ augmented


def assign_leaves(
    vectors: np.ndarray, splits: list[tuple[int, np.ndarray]]
) -> np.ndarray:
    """Return the leaf node of each vector. Split ``i`` has child nodes ``2i + 1`` and ``2i + 2``."""
    nodes = np.zeros(len(vectors), dtype=np.int32)
    for split_idx, (node, centres) in enumerate(splits):
        in_node = nodes == node
        nodes[in_node] = (
            2 * split_idx + 1 + nearest_centres(vectors[in_node], centres)[0]
        )
    return nodes


def posteriors(
    vectors: np.ndarray, priors: np.ndarray, means: np.ndarray, variances: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the posteriors (one row per component) and log-likelihoods under a diagonal Gaussian mixture."""
    with np.errstate(divide="ignore"):
        constants = np.log(priors) - np.log(2 * np.pi * variances).sum(axis=1) / 2
    log_joint = (
        constants[:, None] - squared_distances(vectors, means, 1 / variances) / 2
    )
    max_log_joint = log_joint.max(axis=0)
    unnormalised = np.exp(log_joint - max_log_joint)
    total = sum(unnormalised)
    return unnormalised / total, max_log_joint + np.log(total)


def nearest_rows(
    queries: np.ndarray, candidates: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of each query's ``k`` nearest candidates and the exact distances to them.

    Candidates are ranked with a single-precision matrix product over cache-sized chunks of queries. Queries whose
    neighbours are too close to rank reliably fall back to double precision, then to direct coordinate differences.
    """
    k = min(k, len(candidates))
    indices = np.empty((len(queries), k), np.int64)
    distances = np.empty((len(queries), k))
    if not indices.size:
        return indices, distances
    origin = np.median(candidates, axis=0)
    scale = (
        max(np.abs(vectors - origin).max() for vectors in (queries, candidates)) or 1.0
    )
    scaled_queries = (queries - origin) / scale
    scaled_candidates = (candidates - origin) / scale
    left = np.column_stack([scaled_queries, np.ones(len(queries))])
    right = np.vstack(
        [-2 * scaled_candidates.T, np.square(scaled_candidates).sum(axis=1)]
    )

    def split_into_chunks(rows: np.ndarray) -> list[np.ndarray]:
        chunk_size = max(16, MAX_SCORES_PER_CHUNK // len(candidates))
        return [
            rows[start : start + chunk_size]
            for start in range(0, len(rows), chunk_size)
        ]

    def select_nearest(rows: np.ndarray, scores: np.ndarray) -> None:
        for rank in range(k):
            indices[rows, rank] = best = scores.argmin(axis=1)
            scores[np.arange(len(rows)), best] = np.inf
        distances[rows] = np.sqrt(
            np.square(candidates[indices[rows]] - queries[rows, None]).sum(axis=2)
        )

    pending = np.arange(len(queries))
    for dtype in (np.float32, np.float64):
        right_cast = right.astype(dtype)
        float_info = np.finfo(dtype)
        for rows in split_into_chunks(pending):
            select_nearest(rows, left[rows].astype(dtype) @ right_cast)
        max_sq_distances = np.square(distances[pending].max(axis=1) / scale)
        rounding_error = (
            float_info.eps * np.square(scaled_queries[pending]).sum(axis=1)
            + float_info.tiny
        )
        pending = pending[
            (max_sq_distances > 0)
            & (max_sq_distances < ROUNDING_ERROR_MARGIN * rounding_error)
        ]
    for rows in split_into_chunks(pending):
        select_nearest(rows, squared_distances(candidates, queries[rows]))
    return indices, distances


def refine_beams(
    vectors: np.ndarray, beams: pa.Array, beam_widths: np.ndarray, pivots: pa.Table
) -> pa.Array:
    """Expand each beam's cells into their child pivots, if any, and keep the nearest entries up to its beam width.

    A beam lists the ``distance`` and ``id`` of cells, with ties resolved to the lowest id. ``pivots`` must be
    sorted by ``cell`` and ``id``.
    """
    beam_indices = np.repeat(np.arange(len(beams)), beams.value_lengths().to_numpy())
    distances, cells = (
        beams.flatten().field(name).to_numpy() for name in ("distance", "id")
    )
    parents = pivots["cell"].to_numpy()
    pivot_ids = pivots["id"].to_numpy()
    centres = to_matrix(pivots["features"], vectors.shape[1])
    is_leaf = ~np.isin(cells, parents)
    cell_order = np.argsort(cells, kind="stable")
    parts = [(beam_indices[is_leaf], distances[is_leaf], cells[is_leaf])]
    for cell in np.unique(cells[~is_leaf]):
        children = slice(
            parents.searchsorted(cell), parents.searchsorted(cell, "right")
        )
        query_indices = beam_indices[
            cell_order[
                cells.searchsorted(cell, "left", cell_order) : cells.searchsorted(
                    cell, "right", cell_order
                )
            ]
        ]
        child_indices, child_distances = nearest_rows(
            vectors[query_indices], centres[children], beam_widths[query_indices].max()
        )
        parts.append(
            (
                np.repeat(query_indices, child_indices.shape[1]),
                child_distances.ravel(),
                pivot_ids[children][child_indices].ravel(),
            )
        )
    beam_indices, distances, cells = map(np.concatenate, zip(*parts, strict=True))
    order = np.lexsort((cells, distances, beam_indices))
    sizes = np.bincount(beam_indices, minlength=len(beams))
    selected = order[
        np.arange(len(order)) < np.repeat(np.cumsum(sizes) - sizes + beam_widths, sizes)
    ]
    entries = pa.StructArray.from_arrays(
        [distances[selected], cells[selected]], ["distance", "id"]
    )
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(np.minimum(sizes, beam_widths))), entries
    )


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], min_rows: int
) -> Iterator[pa.Table]:
    """Combine batches into tables of at least ``min_rows`` rows. The last table may have fewer."""
    buffer, num_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        num_rows += len(batch)
        if num_rows >= min_rows:
            yield pa.Table.from_batches(buffer)
            buffer, num_rows = [], 0
    if num_rows:
        yield pa.Table.from_batches(buffer)


def label_components(edges: np.ndarray, num_nodes: int) -> np.ndarray:
    """Label each node with the lowest id in its connected component.

    Node ids start at 0, and each column of ``edges`` is one edge.
    """
    parents = np.arange(num_nodes)
    while edges.size:
        np.minimum.at(parents, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        edges = parents[edges]
        edges = edges[:, edges[0] != edges[1]]
    return parents
