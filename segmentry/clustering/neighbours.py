"""Approximate nearest neighbour search over a tree of cells, with empirically calibrated recall.

All vectors start in the root cell. An oversized cell is split by sampling some of its vectors as pivots and assigning
the rest to the nearest one, level by level, until no cell is oversized. Each vector then runs a beam search down the
tree, keeping the cells with the nearest pivots, and is compared with all other vectors routed to any of those cells.
Two neighbours are compared whenever their beams overlap, so a narrow beam is enough even for large tables, and a vector
is shuffled only once per cell in its beam. The beam width is calibrated once, against a brute-force search for a small
sample of the vectors. Each level is stored as a table, so the same algorithm works at any scale.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    first,
    flatten,
    greatest,
    least,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    xxhash64,
)

from segmentry.bounded import create_small_df
from segmentry.clustering.seeding import rows_to_centroids
from segmentry.functions.chance import DEFAULT_SEED
from segmentry.functions.kernels import (
    refine_beams,
    nearest_rows,
    to_matrix,
    to_vectors,
)
from segmentry.operators.skew import fits_broadcast, skew_join, top_per_group
from segmentry.workspace import checkpoint, checkpoint_to_parquet

CALIBRATION_QUERIES = 400
# Number of beam widths evaluated per calibration round, and the growth factor between consecutive widths.
BEAMS_PER_TRIAL = 10
BEAM_GROWTH = 1.3
ROOT = 0


@dataclass(frozen=True)
class SearchOptions:
    """Target recall and size limits for a nearest neighbour search."""

    recall: float = 0.96
    max_cell_size: int = 4096
    """Cells with more vectors than this are split into cells of about a quarter of this size."""
    max_pivots: int = 1000
    """Maximum number of child cells per split."""
    max_visitors: int = 50_000
    """Maximum number of queries that a task compares with a cell at a time."""
    seed: int = DEFAULT_SEED


DEFAULT_SEARCH = SearchOptions()


def nearest_neighbours(
    points: DataFrame, width: int, k: int, options: SearchOptions = DEFAULT_SEARCH
) -> DataFrame:
    """Return ``k`` neighbours per point as rows of ``point_id``, ``rank``, ``neighbour_id`` and exact ``distance``.

    Vectors are deduplicated before the search. Points with identical vectors are interchangeable as neighbours, so
    keeping ``k + 1`` of them is enough for any query, and a heavily duplicated vector cannot skew a cell.
    """
    features_df = points.select(col("point_id").alias("id"), "features")
    capped_df = top_per_group(features_df, ["features"], ["id"], k + 1)
    vectors = checkpoint_to_parquet(
        capped_df.groupBy("features").agg(
            F.min("id").alias("id"), collect_list("id").alias("ids")
        )
    )
    if vectors.isEmpty():
        return create_small_df(
            points.sparkSession,
            [],
            "point_id bigint, rank int, neighbour_id bigint, distance double",
        )
    tree = CellTree(vectors, width, options)
    matches_df = tree.search(tree.beam_for(k + 1), k + 1)
    frequent_df = checkpoint_to_parquet(
        vectors.filter(size("ids") > k).join(
            matches_df.filter(size("ids") > k).drop("ids"), "id"
        )
    )
    overflow_df = skew_join(
        features_df, frequent_df.drop("id"), "features", "inner"
    ).filter("NOT array_contains(ids, id)")
    all_matches_df = matches_df.select(explode("ids").alias("id"), "found").union(
        overflow_df.select("id", "found")
    )
    neighbours = F.slice(
        F.filter("found", lambda neighbour: neighbour["id"] != col("id")), 1, k
    )
    return all_matches_df.select(
        "id", posexplode(neighbours).alias("place", "neighbour")
    ).selectExpr(
        "id AS point_id",
        "place + 1 AS rank",
        "neighbour.id AS neighbour_id",
        "neighbour.distance",
    )


class CellTree:
    """Tree index over distinct ``features``, each with an ``id`` and its point ``ids``. Cells are keyed by pivot id."""

    def __init__(self, vectors: DataFrame, width: int, options: SearchOptions):
        self.width = width
        self.options = options
        self.vectors = vectors
        self.levels: list[DataFrame] = []
        """The pivots at each level, each with the parent ``cell`` that it splits."""
        self.crown: list[pa.Table] = []
        """The top levels that are small enough to broadcast. Traversing them requires no shuffle."""
        assigned_df = vectors.withColumn("cell", lit(ROOT).cast("bigint"))
        while not (oversized_df := self._crowded_cells(assigned_df)).isEmpty():
            assigned_df = self._split(
                skew_join(assigned_df, oversized_df, "cell", "inner")
            )

    def search(self, beam_width: int, k: int) -> DataFrame:
        """Return each vector's ``id`` and ``ids``, with the ``k`` nearest points in its beam as ``found``."""
        width = self.width

        def search_tile(tile: pa.Table) -> pa.Table:
            tile = tile.take(np.unique(tile["id"].to_numpy(), return_index=True)[1])
            vectors = to_matrix(tile["features"], width)
            point_ids = tile["ids"].combine_chunks()
            indices, distances = nearest_rows(vectors, vectors, k)
            neighbour_ids = point_ids.take(indices.ravel())
            sizes = neighbour_ids.value_lengths().to_numpy()
            offsets = np.append(0, np.cumsum(sizes))[:: indices.shape[1]]
            list_arrays = [
                pa.ListArray.from_arrays(offsets, flat)
                for flat in (np.repeat(distances, sizes), neighbour_ids.flatten())
            ]
            return pa.table(
                [tile["id"], point_ids, *list_arrays],
                ["query", "ids", "distance", "id"],
            )

        schema = (
            "query bigint, ids array<bigint>, distance array<double>, id array<bigint>"
        )
        matches_df = (
            self._tiled(self._visits(beam_width))
            .groupBy("cell", "tile")
            .applyInArrow(search_tile, schema)
        )
        # A vector's candidate lists come from different tasks, so map-side aggregation would have nothing to combine.
        candidates_df = matches_df.repartition("query").selectExpr(
            "query AS id", "ids", "arrays_zip(distance, id) AS found"
        )
        top_k = F.slice(
            array_distinct(sort_array(flatten(collect_list("found")))), 1, k
        )
        return checkpoint_to_parquet(
            candidates_df.groupBy("id").agg(
                first("ids").alias("ids"), top_k.alias("found")
            )
        )

    def route(self, queries: DataFrame, level: int = 0) -> DataFrame:
        """Route each query from its ``found`` cells above ``level`` down to a beam of ``wanted`` leaf cells."""
        width = self.width
        broadcast_levels = self.crown[level:]

        def traverse_levels(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                vectors = to_matrix(batch["features"], width)
                beams = batch["found"]
                for pivots in broadcast_levels:
                    beams = refine_beams(
                        vectors, beams, batch["wanted"].to_numpy(), pivots
                    )
                yield batch.set_column(
                    batch.schema.get_field_index("found"), "found", beams
                )

        if broadcast_levels:
            queries = queries.mapInArrow(traverse_levels, queries.schema.simpleString())
        return reduce(
            self.look_inside, self.levels[level + len(broadcast_levels) :], queries
        )

    def look_inside(self, queries: DataFrame, pivots: DataFrame) -> DataFrame:
        """Expand each query's ``found`` cells into their child pivots and keep the ``wanted`` nearest.

        Cells without children are left unchanged. Hot cells are salted to spread their queries across tasks. Ties
        resolve to the lowest id, so the result does not depend on row order after a shuffle.
        """
        width = self.width

        def find_nearest_pivots(
            pivot_table: pa.Table, query_table: pa.Table
        ) -> pa.Table:
            pivot_table = pivot_table.sort_by("id")
            vectors = [
                to_matrix(table["features"], width)
                for table in (query_table, pivot_table)
            ]
            indices, distances = nearest_rows(
                *vectors, query_table["wanted"].to_numpy().max(initial=1)
            )
            pivot_ids = pivot_table["id"].to_numpy()[indices]
            return pa.table(
                {
                    "query": query_table["id"],
                    "distance": to_vectors(distances),
                    "id": to_vectors(pivot_ids),
                }
            )

        probes_df = queries.withColumn("found", explode("found")).withColumn(
            "cell", col("found.id")
        )
        salt_counts_df = probes_df.groupBy("cell").agg(
            ceil(count("*") / self.options.max_visitors).alias("parts")
        )
        parent_cells_df = checkpoint(salt_counts_df.join(pivots, "cell", "left_semi"))
        probes_df = skew_join(probes_df, parent_cells_df, "cell")
        # Both sides can share lineage. Alias the columns to avoid ambiguous references in the cogroup.
        aliased_cols = ["cell AS cell", "id AS id", "features AS features"]
        salted_queries = probes_df.filter("parts IS NOT NULL").selectExpr(
            *aliased_cols, "wanted", "pmod(xxhash64(id), parts) AS part"
        )
        salted_pivots = pivots.join(parent_cells_df, "cell").selectExpr(
            *aliased_cols, "explode(sequence(0L, parts - 1)) AS part"
        )
        cogrouped = salted_pivots.groupBy("cell", "part").cogroup(
            salted_queries.groupBy("cell", "part")
        )
        matches_df = cogrouped.applyInArrow(
            find_nearest_pivots,
            "query bigint, distance array<double>, id array<bigint>",
        )
        candidates_df = matches_df.selectExpr(
            "query AS id", "arrays_zip(distance, id) AS found"
        ).union(probes_df.filter("parts IS NULL").select("id", array("found")))
        # collect_list is bounded here: a query has one short list per cell in its beam.
        merged_df = candidates_df.groupBy("id").agg(
            sort_array(flatten(collect_list("found"))).alias("found")
        )
        return checkpoint_to_parquet(
            queries.drop("found")
            .join(merged_df, "id")
            .withColumn("found", expr("slice(found, 1, wanted)"))
        )

    def beam_for(self, k: int) -> int:
        """Return a beam width that meets the target recall on a sample and covers at least ``k`` points."""
        if not self.levels:
            return 1
        true_pairs = self._true_pairs(k)
        rows = [
            (pair_id, endpoint, vector)
            for pair_id, pair in enumerate(true_pairs)
            for endpoint, vector in enumerate(pair)
        ]
        if not rows:
            return k
        sample_df = create_small_df(
            self.vectors.sparkSession, rows, "pair int, end int, features array<double>"
        )
        cells = flatten(collect_list("found.id"))
        beams_overlap = (size(array_distinct(cells)) < size(cells)).cast("int")
        for steps in itertools.batched(itertools.count(), BEAMS_PER_TRIAL):
            beam_widths = sorted({round(k * BEAM_GROWTH**step) for step in steps})
            trials_df = sample_df.withColumn("beam", explode(lit(beam_widths)))
            trials_df = trials_df.withColumn(
                "id", expr(f"beam * {len(rows)}L + 2 * pair + `end`")
            )
            routed_df = self.route(_init_beams(trials_df, lit(ROOT), col("beam")))
            pairs_df = routed_df.groupBy("beam", "pair").agg(
                beams_overlap.alias("have_met")
            )
            recalls = pairs_df.groupBy("beam").avg("have_met").collect()
            if sufficient_widths := [
                beam_width
                for beam_width, recall in recalls
                if recall >= self.options.recall
            ]:
                return min(sufficient_widths)

    def _crowded_cells(self, assigned_df: DataFrame) -> DataFrame:
        sizes_df = assigned_df.groupBy("cell").agg(count("*").alias("n"))
        return checkpoint(sizes_df.filter(col("n") > self.options.max_cell_size))

    def _split(self, vectors: DataFrame) -> DataFrame:
        """Split oversized cells into a new tree level and return their vectors with the new ``cell``."""
        sample_key = xxhash64(lit(self.options.seed), lit(len(self.levels)), "id")
        sample_df = top_per_group(
            vectors, ["cell"], [sample_key], self.options.max_pivots
        )
        pivots = checkpoint_to_parquet(
            sample_df.filter(
                col("rank") <= 4 * col("n") / self.options.max_cell_size
            ).drop("n", "rank")
        )
        self.levels.append(pivots)
        if fits_broadcast(reduce(DataFrame.unionByName, self.levels)):
            self.crown.append(
                pivots.drop("ids")
                .toArrow()
                .sort_by([("cell", "ascending"), ("id", "ascending")])
            )
        non_pivots = vectors.join(pivots, "id", "left_anti")
        routed_df = self.route(
            _init_beams(non_pivots, col("cell"), lit(1)).drop("cell", "n"),
            len(self.levels) - 1,
        )
        # Assign each pivot to its own cell, so no cell is empty and every split makes progress.
        return checkpoint_to_parquet(
            _assign_cell(routed_df, col("found")[0]["id"]).union(
                _assign_cell(pivots, col("id"))
            )
        )

    def _visits(self, beam_width: int) -> DataFrame:
        """Return one row per vector and ``cell`` in its beam, always including each pivot in its own cell."""
        routed_df = self.route(_init_beams(self.vectors, lit(ROOT), lit(beam_width)))
        probes_df = _assign_cell(
            checkpoint_to_parquet(routed_df.withColumn("found", col("found.id"))),
            explode("found"),
        )
        return reduce(
            DataFrame.union,
            [_assign_cell(pivots, col("id")) for pivots in self.levels],
            probes_df,
        )

    def _tiled(self, probes_df: DataFrame) -> DataFrame:
        """Add a ``tile`` key. Hot cells are salted, with one tile per pair of salts, so all vector pairs are compared."""
        max_tile_size = self.options.max_visitors
        hot_cells_df = (
            probes_df.groupBy("cell")
            .agg(ceil(2 * count("*") / max_tile_size).alias("parts"))
            .filter("parts > 2")
        )
        joined_df = skew_join(
            probes_df, checkpoint_to_parquet(hot_cells_df), "cell"
        ).fillna({"parts": 1})
        salted_df = joined_df.selectExpr(
            "*",
            "pmod(xxhash64(id), parts) AS part",
            "explode(sequence(0L, parts - 1)) AS other",
        )
        tile = least("part", "other") * col("parts") + greatest("part", "other")
        return salted_df.filter("parts = 1 OR part != other").select(
            *probes_df.columns, tile.alias("tile")
        )

    def _true_pairs(self, k: int) -> list[tuple[list[float], list[float]]]:
        """Return ground-truth neighbour pairs for a sample of the vectors, excluding trivial zero-distance matches."""
        width = self.width
        queries = rows_to_centroids(
            self.vectors.orderBy(xxhash64("id"), "id")
            .limit(CALIBRATION_QUERIES)
            .collect()
        )

        def search_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                indices, distances = nearest_rows(
                    queries, to_matrix(batch["features"], width), k
                )
                query_indices = np.repeat(np.arange(len(queries)), indices.shape[1])
                columns = [
                    *batch.take(indices.ravel()).columns,
                    query_indices,
                    distances.ravel(),
                ]
                yield pa.record_batch(columns, ["id", "features", "query", "distance"])

        schema = "id bigint, features array<double>, query bigint, distance double"
        candidates_df = self.vectors.select("id", "features").mapInArrow(
            search_batches, schema
        )
        nearest_df = top_per_group(
            candidates_df, ["query"], ["distance", "id"], k
        ).filter("distance > 0")
        return [
            (queries[row.query].tolist(), row.features) for row in nearest_df.collect()
        ]


def _init_beams(queries: DataFrame, cell: Column, beam_width: Column) -> DataFrame:
    initial_beam = array(
        struct(lit(0.0).alias("distance"), cell.cast("bigint").alias("id"))
    )
    return queries.withColumns({"wanted": beam_width, "found": initial_beam})


def _assign_cell(vectors: DataFrame, cell: Column) -> DataFrame:
    return vectors.select("id", "ids", "features", cell.alias("cell"))
