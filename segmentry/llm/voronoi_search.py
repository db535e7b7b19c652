"""Exact top-k maximum inner product search using a Voronoi k-nearest-neighbour join (Lu et al., 2012).

An extra dimension maps all vectors onto a sphere, where maximizing the inner product is equivalent to minimizing
distance (Neyshabur and Srebro, 2015). Queries and data vectors are assigned to the cell of their nearest pivot.
Per-cell statistics give a search radius around each pivot that contains the results for all of the cell's queries.
Neighbouring cells are grouped, and a data vector is replicated only to groups with a search radius that covers it.
Each group is processed in tiles of bounded size, with exact integer scores.

Pruning is effective only if the data is clustered. Otherwise, the search degrades to a blocked brute-force comparison.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    count,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    sequence,
    size,
    sqrt,
    transform,
    when,
    xxhash64,
)

from segmentry.bounded import nested_literal
from segmentry.functions.chance import DEFAULT_SEED
from segmentry.llm.ragged import slice_by_size, concat_ranges
from segmentry.operators.skew import top_per_group
from segmentry.workspace import checkpoint_to_parquet

# Upper bound on the rounding error of any sum of distances on the unit sphere.
DISTANCE_TOLERANCE = 1e-5
MAX_SCORES_PER_BATCH = 1 << 21
RESULT_SCHEMA = "query_id bigint, vec_id bigint, score bigint"


@dataclass(frozen=True)
class TilingOptions:
    """Partitioning options. These affect performance only, not the result."""

    max_pivots: int = 2048
    queries_per_tile: int = 4096
    vectors_per_tile: int = 8192
    seed: int = DEFAULT_SEED


def quantize(vector: Column | str, scale: float) -> Column:
    """Map each component x to ``floor(scale * x)``. Return null if the vector is null or has null, NaN or infinity."""
    is_finite = forall(vector, lambda x: F.abs(x) < math.inf)
    return when(is_finite, transform(vector, lambda x: floor(x.cast("double") * scale)))


def top_inner_products(
    queries: DataFrame,
    data: DataFrame,
    k: int,
    exclude_self: bool = True,
    tiling: TilingOptions = TilingOptions(),
) -> DataFrame:
    """Return up to k top-scoring data rows per query as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    Both inputs need a ``vec_id`` and an integer ``vector`` column. Ties are broken by the smaller id. With
    ``exclude_self``, a query never matches the row with its own id. Rows with a null id, vector or component are
    dropped. Rows are deduplicated by id, keeping the smallest vector. Shorter vectors are zero-padded. Raises
    ``ValueError`` if a score could reach 2^63.
    """
    n_neighbours = k + exclude_self
    queries = checkpoint_to_parquet(_prepare_vectors(queries))
    # Among duplicate vectors, only those with the smallest ids can appear in a result, so drop the rest.
    data = checkpoint_to_parquet(
        top_per_group(
            _prepare_vectors(data), ["vector"], ["vec_id"], n_neighbours
        ).drop("rank")
    )
    (n_queries, query_dim, query_norm), (n_data, data_dim, data_norm) = _vector_stats(
        queries
    ), _vector_stats(data)
    if not n_queries or not n_data:
        return _top_k_per_query(
            queries.sparkSession.createDataFrame([], RESULT_SCHEMA), k
        )
    if query_norm * data_norm >= 2.0**63:
        raise ValueError(
            "the vectors are too long for their inner products to fit a bigint"
        )

    sphere = _SphereTransform(max(query_dim, data_dim), max(data_norm, 1.0))
    pivots_df = data.orderBy(xxhash64(lit(tiling.seed), "vec_id")).limit(
        min(tiling.max_pivots, math.isqrt(n_data))
    )
    cells = _VoronoiCells(
        sphere,
        np.unique(
            sphere.lift(sphere.matrix(pivots_df.toArrow()["vector"].combine_chunks())),
            axis=0,
        ),
    )
    queries = checkpoint_to_parquet(
        queries.withColumn("home", cells.home(is_query=True))
    )
    plan = _plan(
        cells,
        queries,
        checkpoint_to_parquet(data.select(cells.home(is_query=False).alias("home"))),
        n_neighbours,
        tiling,
    )

    # float64 products are exact below 2^53 and much faster than integer products.
    score_dtype = np.float64 if query_norm * data_norm < 2.0**52 else np.int64
    solver = _TileSolver(cells, plan.reach, k, exclude_self, score_dtype)
    tile_keys = ["group", "block", "shard"]
    tiles = (
        plan.deal_queries(queries)
        .groupBy(*tile_keys)
        .cogroup(plan.deal_data(data).groupBy(*tile_keys))
    )
    return _top_k_per_query(
        tiles.applyInArrow(
            lambda left, right: solver.solve(left, right), RESULT_SCHEMA
        ),
        k,
    )


@dataclass(frozen=True)
class _SphereTransform:
    width: int
    largest_norm: float

    def matrix(self, vectors: pa.Array) -> np.ndarray:
        matrix = np.zeros((len(vectors), self.width), np.int64)
        flat_indices = concat_ranges(
            np.arange(len(vectors)) * self.width, vectors.value_lengths().to_numpy()
        )
        matrix.ravel()[flat_indices] = vectors.flatten().to_numpy()
        return matrix

    def lift(self, matrix: np.ndarray, is_query: bool = False) -> np.ndarray:
        """Map vectors onto the unit sphere by scaling them and appending one coordinate.

        Queries are normalized and get a 0, so zero queries stay at the origin. Data vectors are divided by
        ``largest_norm`` and get the value that brings them to unit norm.
        """
        if is_query:
            scaled = matrix / np.maximum(
                np.linalg.norm(matrix, axis=1, keepdims=True), 1
            )
            return np.column_stack([scaled, np.zeros(len(scaled))])
        scaled = matrix / self.largest_norm
        return np.column_stack(
            [scaled, np.sqrt(np.maximum(1 - (scaled * scaled).sum(axis=1), 0))]
        )


@dataclass(frozen=True)
class _VoronoiCells:
    sphere: _SphereTransform
    pivots: np.ndarray

    def distances(self, vectors: pa.Array, is_query: bool) -> Iterator[np.ndarray]:
        """Yield the vector-to-pivot distance matrix in batches of rows."""
        for row_slice in slice_by_size(
            np.full(len(vectors), len(self.pivots)), MAX_SCORES_PER_BATCH
        ):
            yield _pairwise_distances(
                self.sphere.lift(self.sphere.matrix(vectors[row_slice]), is_query),
                self.pivots,
            )

    def home(self, is_query: bool) -> Column:
        """Return a struct column with each vector's ``cell`` and its ``distance`` to that cell's pivot."""

        def assign_cells(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                for distances in self.distances(batch, is_query):
                    nearest = [
                        distances.argmin(axis=1).astype(np.int32),
                        distances.min(axis=1),
                    ]
                    yield pa.StructArray.from_arrays(nearest, ["cell", "distance"])

        return arrow_udf(assign_cells, "cell int, distance double")("vector")


@dataclass(frozen=True)
class _SearchPlan:
    """Search radius (``reach``) and ``group`` per cell; number of query ``blocks`` and data ``shards`` per group."""

    cells: _VoronoiCells
    reach: np.ndarray
    group: np.ndarray
    blocks: np.ndarray
    shards: np.ndarray

    def deal_queries(self, queries: DataFrame) -> DataFrame:
        """Hash each query to one block of its group and replicate it across the group's shards."""
        grouped_df = queries.withColumn(
            "group", nested_literal(self.group.tolist(), "array<int>")[col("home.cell")]
        )
        tile_cols = [
            "group",
            _hash_bucket(self.blocks).alias("block"),
            _explode_buckets(self.shards).alias("shard"),
        ]
        return grouped_df.select(*tile_cols, "vec_id", "vector", "home.cell")

    def deal_data(self, data: DataFrame) -> DataFrame:
        """Hash each vector to one shard of every group in search range and replicate it across that group's blocks."""
        cells, search_radii = self.cells, self.reach
        membership = (self.group[:, None] == np.arange(len(self.blocks))).astype(
            np.float32
        )

        def find_candidate_groups(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                for distances in cells.distances(batch, is_query=False):
                    in_range = (distances <= search_radii).astype(
                        np.float32
                    ) @ membership > 0
                    offsets = np.append(0, np.cumsum(in_range.sum(axis=1)))
                    yield pa.ListArray.from_arrays(
                        offsets, np.nonzero(in_range)[1].astype(np.int32)
                    )

        grouped_df = data.withColumn(
            "group", explode(arrow_udf(find_candidate_groups, "array<int>")("vector"))
        )
        tile_cols = [
            "group",
            _explode_buckets(self.blocks).alias("block"),
            _hash_bucket(self.shards).alias("shard"),
        ]
        return grouped_df.select(*tile_cols, "vec_id", "vector")


@dataclass(frozen=True)
class _TileSolver:
    cells: _VoronoiCells
    reach: np.ndarray
    k: int
    exclude_self: bool
    arithmetic: type

    def solve(self, queries: pa.Table, data: pa.Table) -> pa.Table:
        """Return the top k data vectors for each query within one tile."""
        sphere = self.cells.sphere
        queries, data = queries.sort_by("cell"), data.sort_by("vec_id")
        query_matrix, data_matrix = (
            sphere.matrix(table["vector"].combine_chunks()) for table in (queries, data)
        )
        query_ids = queries["vec_id"].to_numpy()
        cell_ids = queries["cell"].to_numpy()
        vec_ids = data["vec_id"].to_numpy()
        lifted = sphere.lift(data_matrix)
        results = [np.zeros((3, 0), np.int64)]
        for row_slice in slice_by_size(
            np.full(len(queries), len(data)), MAX_SCORES_PER_BATCH
        ):
            batch_cells = np.unique(cell_ids[row_slice])
            in_range = (
                _pairwise_distances(lifted, self.cells.pivots[batch_cells])
                <= self.reach[batch_cells]
            ).any(axis=1)
            if in_range.any():
                scores = (
                    query_matrix[row_slice].astype(self.arithmetic)
                    @ data_matrix[in_range].astype(self.arithmetic).T
                )
                results.append(
                    self._highest(
                        scores.astype(np.int64), query_ids[row_slice], vec_ids[in_range]
                    )
                )
        return pa.table(list(np.hstack(results)), ["query_id", "vec_id", "score"])

    def _highest(
        self, scores: np.ndarray, query_ids: np.ndarray, vec_ids: np.ndarray
    ) -> np.ndarray:
        """Select the top k scores per query. Columns are sorted by id, so ties resolve to the leftmost column."""
        is_allowed = (query_ids[:, None] != vec_ids) | (not self.exclude_self)
        scores[~is_allowed] = np.iinfo(np.int64).min
        k = min(self.k, len(vec_ids))
        kth_score = np.partition(scores, -k, axis=1)[:, -k, None]
        is_above = scores > kth_score
        is_tied = scores == kth_score
        is_tied &= np.cumsum(is_tied, axis=1, dtype=np.int32) <= k - is_above.sum(
            axis=1, keepdims=True
        )
        rows, columns = np.nonzero((is_above | is_tied) & is_allowed)
        return np.stack([query_ids[rows], vec_ids[columns], scores[rows, columns]])


def _plan(
    cells: _VoronoiCells,
    queries: DataFrame,
    data: DataFrame,
    n_neighbours: int,
    tiling: TilingOptions,
) -> _SearchPlan:
    """Compute each cell's search radius and group the cells, collecting at most ``n_neighbours`` + 2 rows per pivot.

    If ``n_neighbours`` vectors lie within d of a pivot and its queries lie within r, then by the triangle inequality
    each query's results are within d + r of the query, and therefore within d + 2r of the pivot.
    """
    pivot_distances = _pairwise_distances(cells.pivots, cells.pivots)
    query_stats = _summary(queries, len(pivot_distances))
    data_stats = _summary(data, len(pivot_distances))
    nearest_pdf = (
        top_per_group(data.select("home.*"), ["cell"], ["distance"], n_neighbours)
        .toArrow()
        .to_pandas()
    )
    search_radii = np.full(len(pivot_distances), -np.inf)
    group_ids = np.full(len(pivot_distances), -1)
    cell_order = _nearest_neighbour_order(
        np.flatnonzero(query_stats.n), pivot_distances
    )
    for cell in cell_order:
        upper_bounds = (
            pivot_distances[cell, nearest_pdf.cell] + nearest_pdf.distance.to_numpy()
        )
        kth_bound = (
            np.partition(upper_bounds, n_neighbours - 1)[n_neighbours - 1]
            if len(upper_bounds) >= n_neighbours
            else np.inf
        )
        search_radii[cell] = (
            kth_bound + 2 * query_stats.radius[cell] + DISTANCE_TOLERANCE
        )
    block_counts, shard_counts = [], []
    for cell_slice in slice_by_size(
        query_stats.n.to_numpy()[cell_order], tiling.queries_per_tile
    ):
        group_cells = cell_order[cell_slice]
        group_ids[group_cells] = len(block_counts)
        in_range = (
            pivot_distances[group_cells] - data_stats.radius.to_numpy()
            <= search_radii[group_cells, None]
        ).any(axis=0)
        block_counts.append(
            max(1, round(query_stats.n[group_cells].sum() / tiling.queries_per_tile))
        )
        shard_counts.append(
            max(1, math.ceil(data_stats.n[in_range].sum() / tiling.vectors_per_tile))
        )
    return _SearchPlan(
        cells, search_radii, group_ids, np.array(block_counts), np.array(shard_counts)
    )


def _summary(df: DataFrame, n_cells: int) -> pd.DataFrame:
    """Return each cell's row count (``n``) and maximum distance to its pivot (``radius``)."""
    stats_df = df.groupBy("home.cell").agg(
        count("*").alias("n"), F.max("home.distance").alias("radius")
    )
    return (
        stats_df.toArrow()
        .to_pandas()
        .set_index("cell")
        .reindex(range(n_cells), fill_value=0)
    )


def _nearest_neighbour_order(
    cell_ids: np.ndarray, pivot_distances: np.ndarray
) -> np.ndarray:
    """Order cells by greedily visiting the nearest unvisited cell."""
    path, unvisited = [cell_ids[0]], cell_ids[1:]
    while len(unvisited):
        path.append(unvisited[pivot_distances[path[-1], unvisited].argmin()])
        unvisited = unvisited[unvisited != path[-1]]
    return np.array(path)


def _pairwise_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    squared_distances = (
        (left * left).sum(axis=1)[:, None]
        + (right * right).sum(axis=1)
        - 2 * left @ right.T
    )
    return np.sqrt(np.maximum(squared_distances, 0))


def _hash_bucket(bucket_counts: np.ndarray) -> Column:
    return pmod(
        F.hash("vec_id"),
        nested_literal(bucket_counts.tolist(), "array<int>")[col("group")],
    )


def _explode_buckets(bucket_counts: np.ndarray) -> Column:
    return explode(
        sequence(
            lit(0),
            nested_literal(bucket_counts.tolist(), "array<int>")[col("group")] - 1,
        )
    )


def _prepare_vectors(df: DataFrame) -> DataFrame:
    typed_df = df.select(
        col("vec_id").cast("bigint"), col("vector").cast("array<bigint>")
    )
    valid_vector = when(forall("vector", lambda x: x.isNotNull()), col("vector"))
    return typed_df.groupBy("vec_id").agg(F.min(valid_vector).alias("vector")).dropna()


def _vector_stats(df: DataFrame) -> tuple[int, int, float]:
    """Return the vector count, maximum dimension and maximum L2 norm."""
    squared_norm = aggregate(
        "vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    return df.agg(count("*"), F.max(size("vector")), sqrt(F.max(squared_norm))).first()


def _top_k_per_query(candidates: DataFrame, k: int) -> DataFrame:
    top_k_df = top_per_group(candidates, ["query_id"], [desc("score"), "vec_id"], k)
    return top_k_df.select("query_id", "rank", "vec_id", "score")
