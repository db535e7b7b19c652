"""Exact density-based clustering (DBSCAN) on a grid, based on Gan and Tao (2015).

Most users lie close together, so enumerating all neighbour pairs would take quadratic time. Instead, the space is
partitioned into cells small enough that all points in a cell are neighbours. A cell with enough points is *dense*:
all its points are core points of one segment and need no pairwise comparison. Only the few points in the remaining
*sparse* cells need an individual neighbour search. Connectivity between two dense cells is tested with their
bounding boxes, which are subdivided only when the test is inconclusive and could still change a segment.

In this module, a *site* is a distinct vector weighted by its point count. A *node* is a dense cell or a site in a
sparse cell, and is identified by the minimum id of its points.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import count, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    floor,
    isnull,
    least,
    lit,
    min_by,
    struct,
    when,
)

from segmentry.bounded import nested_literal
from segmentry.functions.vectors import Metric, coordinates_sql, distance, double_sql
from segmentry.operators.components import connected_components
from segmentry.operators.points import distinct_points
from segmentry.operators.skew import skew_join
from segmentry.workspace import checkpoint, checkpoint_to_parquet

# The number of neighbouring cells grows exponentially with the number of dimensions.
MAX_WIDTH = 4
RADII_PER_BLOCK = 16


@dataclass(frozen=True)
class Grid:
    """A grid of cells whose diagonal is just under ``radius``.

    A block spans an integer number of cells and its side length is a power of two. Division by that length is exact,
    so coordinates of any magnitude map to the correct cell.
    """

    width: int
    radius: float

    @property
    def block(self) -> float:
        """The side length of a block."""
        return 2.0 ** math.ceil(math.log2(RADII_PER_BLOCK * self.radius))

    @property
    def cells_per_block(self) -> int:
        """The number of cells along one side of a block, with a margin for rounding error."""
        return math.ceil(self.block * math.sqrt(self.width) / (0.999 * self.radius))

    @property
    def side(self) -> float:
        """The side length of a cell."""
        return self.block / self.cells_per_block

    def cell(self, vector_col: str = "features") -> Column:
        """Return the cell key of a vector column, with the cell index along each axis in ``place``.

        Where consecutive doubles are more than a block apart, neighbours must have equal coordinates. These coordinates
        are stored directly in ``far``, because their cell index would overflow a bigint.
        """
        indices, far_coords = [], []
        for coord in map(expr, coordinates_sql(vector_col, self.width)):
            is_far = F.abs(coord) >= self.block * 2.0**53
            index = (coord / self.block).cast("bigint") * self.cells_per_block + floor(
                self._in_block(coord)
            )
            indices.append(when(is_far, 0).otherwise(index))
            far_coords.append(when(is_far, coord).otherwise(0.0))
        return struct(array(*indices).alias("place"), array(*far_coords).alias("far"))

    def part(self, level: int, vector_col: str = "features") -> Column:
        """Return the subcell containing a vector. Level 0 is the whole cell, and each level halves the side length."""
        offsets = [
            self._in_block(coord)
            for coord in map(expr, coordinates_sql(vector_col, self.width))
        ]
        subcell_indices = [
            floor(least((offset - floor(offset)) * 2.0**level, lit(2.0**level - 1)))
            for offset in offsets
        ]
        return struct(
            self.cell(vector_col).alias("cell"), array(*subcell_indices).alias("halves")
        )

    def reach(self, df: DataFrame) -> DataFrame:
        """Replicate each row to every ``cell`` that could contain a neighbour of a point in the row's own cell."""
        max_offset = math.ceil(self.radius / self.side)
        offsets = [
            offset
            for offset in product(range(-max_offset, max_offset + 1), repeat=self.width)
            if math.hypot(*(max(abs(delta) - 1, 0) for delta in offset)) * self.side
            <= self.radius
        ]
        exploded = df.withColumn(
            "step", explode(nested_literal(offsets, "array<array<int>>"))
        )
        shifted_indices = array(
            *[expr(f"cell.place[{dim}] + step[{dim}]") for dim in range(self.width)]
        )
        return exploded.withColumn(
            "cell", struct(shifted_indices.alias("place"), "cell.far")
        ).drop("step")

    def are_neighbours(self, left_col: str, right_col: str) -> Column:
        """Return whether two vector columns are within the radius of each other."""
        return distance(left_col, right_col, self.width) <= self.radius

    def box(self) -> Column:
        """Return an aggregate expression for the bounding box of a group of sites, with one site as its ``sample``."""
        coords = [col("features")[dim] for dim in range(self.width)]
        return struct(
            array(*map(F.min, coords)).alias("low"),
            array(*map(F.max, coords)).alias("high"),
            array(*[min_by(coord, "id") for coord in coords]).alias("sample"),
        ).alias("box")

    def _in_block(self, coord: Column) -> Column:
        """Return a coordinate's offset, in cells, from the boundary of its block that is nearest the origin."""
        return coord % self.block / self.block * self.cells_per_block


def density_clusters(
    points: DataFrame, width: int, id_column: str, radius: float, min_points: int
) -> DataFrame:
    """Run DBSCAN and add each point's ``role`` (core, border or noise) and ``segment``.

    A core point has at least ``min_points`` within ``radius``, including itself. A segment's id is the minimum id of
    its core points, and a border point is assigned the lowest neighbouring segment. ``id_column`` must be a unique
    bigint. ``points`` is scanned more than once.
    """
    if not 1 <= width <= MAX_WIDTH:
        raise ValueError(
            f"density clustering takes vectors of 1 to {MAX_WIDTH} coordinates"
        )
    grid = Grid(width, radius)
    deduplicated = distinct_points(points, id_column).withColumnRenamed(id_column, "id")
    sites = checkpoint(deduplicated.withColumn("cell", grid.cell()))
    cells = sites.groupBy("cell").agg(
        F.min("id").alias("node"), F.sum("weight").alias("weight"), grid.box()
    )
    dense_cells = checkpoint(cells.filter(col("weight") >= min_points).drop("weight"))
    sites = skew_join(sites, dense_cells.drop("box"), "cell").withColumns(
        {"sparse": isnull("node"), "node": coalesce("node", "id")}
    )

    neighbour_counts = checkpoint(_count_sparse_site_neighbours(sites, grid))
    sparse_cores = (
        neighbour_counts.groupBy("a")
        .agg(F.sum("weight").alias("n"))
        .filter(col("n") >= min_points)
        .select("a")
    )
    core_nodes = dense_cells.select("node").union(sparse_cores)
    edges = (
        neighbour_counts.join(sparse_cores, "a")
        .join(core_nodes.toDF("b"), "b")
        .select("a", "b")
    )
    # Add self-loops so that isolated core nodes form their own components.
    components = _link_dense_cells(
        edges.union(core_nodes.select("node", "node")), dense_cells, sites, grid
    )

    node_labels = checkpoint(
        _assign_roles_and_segments(
            components, neighbour_counts.join(sparse_cores, "a", "left_anti")
        )
    )
    vector_labels = checkpoint(
        skew_join(sites.select("features", "node"), node_labels, "node", "inner").drop(
            "node"
        )
    )
    return skew_join(points, vector_labels, "features").fillna({"role": "noise"})


def _count_sparse_site_neighbours(sites: DataFrame, grid: Grid) -> DataFrame:
    """For each sparse site ``a`` and node ``b``, count the node's points that neighbour the site, as ``weight``.

    Join fan-out is bounded because a sparse cell has few sites and each cell has few neighbouring cells.
    """
    query_sites = grid.reach(
        sites.filter("sparse").selectExpr("id AS a", "features AS origin", "cell")
    )
    neighbours = skew_join(sites, checkpoint(query_sites), "cell", "inner").filter(
        grid.are_neighbours("origin", "features")
    )
    return neighbours.groupBy("a", col("node").alias("b")).agg(
        F.sum("weight").alias("weight")
    )


def _link_dense_cells(
    edges: DataFrame, dense_cells: DataFrame, sites: DataFrame, grid: Grid
) -> DataFrame:
    """Add the missing edges between dense cells and return the connected components of the core nodes."""
    candidate_pairs = (
        grid.reach(dense_cells.toDF("cell", "a", "box_a"))
        .join(dense_cells.toDF("cell", "b", "box_b"), "cell")
        .filter("a < b")
    )
    pairs = checkpoint(_compare_boxes(candidate_pairs, grid))
    edges = checkpoint(edges.unionByName(pairs.filter("touch").select("a", "b")))
    components = connected_components(edges)

    cross_component_pairs = (
        pairs.join(components.toDF("a", "component_a"), "a")
        .join(components.toDF("b", "component_b"), "b")
        .filter("component_a != component_b")
    )
    unresolved_pairs = checkpoint(cross_component_pairs.select(pairs.columns))
    for level in count(1):
        if unresolved_pairs.isEmpty():
            return components if level == 1 else connected_components(edges)
        pairs = checkpoint(
            _compare_boxes(_subdivide(unresolved_pairs, sites, grid, level), grid)
        )
        new_edges = pairs.filter("touch").select("a", "b").distinct()
        edges = edges.unionByName(new_edges)
        unresolved_pairs = checkpoint_to_parquet(
            pairs.join(new_edges, ["a", "b"], "left_anti")
        )


def _compare_boxes(pairs: DataFrame, grid: Grid) -> DataFrame:
    """Prune box pairs beyond the radius. ``touch`` marks pairs proven connected because their samples are neighbours."""
    gap_exprs = [
        f"greatest(box_a.low[{dim}] - box_b.high[{dim}], box_b.low[{dim}] - box_a.high[{dim}], 0D)"
        for dim in range(grid.width)
    ]
    nearby_pairs = pairs.filter(
        expr(Metric.EUCLIDEAN.unrolled(gap_exprs, ["0D"] * grid.width)) <= grid.radius
    )
    samples = nearby_pairs.selectExpr(
        "a", "b", "box_a.sample AS in_a", "box_b.sample AS in_b"
    )
    return samples.withColumn("touch", grid.are_neighbours("in_a", "in_b"))


def _subdivide(pairs: DataFrame, sites: DataFrame, grid: Grid, level: int) -> DataFrame:
    """Expand each box pair into pairs of non-empty subcells at ``level``, at most ``2 ** width`` subcells per box."""
    pairs = pairs.withColumns(
        {f"parent_{side}": grid.part(level - 1, f"in_{side}") for side in "ab"}
    )
    parent_keys = pairs.select(
        explode(array("parent_a", "parent_b")).alias("parent")
    ).distinct()
    parent_sites = skew_join(
        sites.withColumn("parent", grid.part(level - 1)), parent_keys, "parent", "inner"
    )
    subcells = (
        parent_sites.groupBy("parent", grid.part(level))
        .agg(grid.box())
        .select("parent", "box")
    )
    return pairs.join(subcells.toDF("parent_a", "box_a"), "parent_a").join(
        subcells.toDF("parent_b", "box_b"), "parent_b"
    )


def _assign_roles_and_segments(
    components: DataFrame, non_core_neighbours: DataFrame
) -> DataFrame:
    """Assign a ``role`` and ``segment`` to each core ``node`` and each non-core site ``a`` with a core neighbour ``b``."""
    segment_ids = components.groupBy("component").agg(F.min("node").alias("segment"))
    core_nodes = skew_join(components, segment_ids, "component").select(
        "node", lit("core").alias("role"), "segment"
    )
    border_nodes = (
        non_core_neighbours.join(core_nodes.withColumnRenamed("node", "b"), "b")
        .groupBy(col("a").alias("node"))
        .agg(lit("border").alias("role"), F.min("segment").alias("segment"))
    )
    return core_nodes.unionByName(border_nodes)
