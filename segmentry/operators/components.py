"""Connected components by iterative graph contraction."""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, greatest, least, min_by

from segmentry.functions.kernels import coalesce_batches, label_components
from segmentry.operators.skew import salted_join
from segmentry.workspace import checkpoint_to_parquet

EDGES_PER_PORTION = 1 << 19


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign a ``component`` id to each ``node`` in the edge columns ``a`` and ``b``. Node ids are bigints.

    Edges are processed in bounded batches, each of which maps its nodes to a leader: the lowest-ranked node reachable
    within the batch. Nodes with the same leader are merged, and the process repeats on the contracted graph. Ranks
    are re-randomized on every iteration, which shrinks any graph by a constant factor in expectation
    (Bögeholz et al., 2020). Each component is identified by one of its nodes.
    """
    components = None
    edges = checkpoint_to_parquet(edges.select("a", "b"))
    for iteration in count():
        num_partitions = max(1, math.ceil(edges.count() / EDGES_PER_PORTION))
        local_leaders = _find_local_leaders(
            edges.coalesce(num_partitions), iteration, EDGES_PER_PORTION
        )
        leaders = checkpoint_to_parquet(
            local_leaders.groupBy("node").agg(min_by("leader", "rank").alias("leader"))
        )
        if components is None:
            components = leaders.withColumnRenamed("leader", "component")
        else:
            components = checkpoint_to_parquet(
                _replace_with_leaders(components, leaders, "component")
            )
        if num_partitions == 1:
            return components
        contracted = _replace_with_leaders(
            _replace_with_leaders(edges, leaders, "a"), leaders, "b"
        ).filter("a != b")
        edges = checkpoint_to_parquet(
            contracted.select(
                least("a", "b").alias("a"), greatest("a", "b").alias("b")
            ).distinct()
        )


def _replace_with_leaders(df: DataFrame, leaders: DataFrame, column: str) -> DataFrame:
    """Replace each node in ``column`` with its leader. Fully contracted components have none and are unchanged."""
    joined = salted_join(df, leaders.toDF(column, "leader"), column)
    return joined.withColumn(column, coalesce("leader", column)).select(df.columns)


def _find_local_leaders(edges: DataFrame, iteration: int, batch_size: int) -> DataFrame:
    """For each batch and ``node``, find the ``leader`` with the lowest ``rank`` reachable within that batch."""

    def label_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in coalesce_batches(batches, batch_size):
            endpoints, endpoint_ranks = np.array(
                [column.to_numpy() for column in batch.columns]
            ).reshape(2, -1)
            ranks, first_indices, inverse_indices = np.unique(
                endpoint_ranks, return_index=True, return_inverse=True
            )
            nodes = endpoints[first_indices]
            labels = label_components(inverse_indices.reshape(2, -1), len(ranks))
            yield pa.record_batch(
                {"node": nodes, "rank": ranks[labels], "leader": nodes[labels]}
            )

    # For a fixed iteration this hash is one-to-one on bigints, so ranks never collide.
    ranked = edges.selectExpr(
        "a",
        "b",
        f"xxhash64({iteration}, a) AS rank_a",
        f"xxhash64({iteration}, b) AS rank_b",
    )
    return ranked.mapInArrow(label_batches, "node bigint, rank bigint, leader bigint")
