"""Validation of nearest neighbour results against brute-force pairwise distances."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame


def assert_valid_neighbours(
    actual: DataFrame, ids: Sequence[int], vectors: np.ndarray, k: int
) -> None:
    """Assert that each point's neighbours are distinct, exclude it and are sorted by distance, with overall recall >= 90%."""
    rows, k = sorted(actual.collect()), min(k, len(ids) - 1)
    assert [row[:2] for row in rows] == [
        (point_id, rank + 1) for point_id in ids for rank in range(k)
    ]
    index_by_id = {point_id: index for index, point_id in enumerate(ids)}
    hits = 0
    for index, vector in enumerate(vectors):
        point_rows = rows[index * k : (index + 1) * k]
        neighbours = [index_by_id[row.neighbour_id] for row in point_rows]
        assert len({index, *neighbours}) == k + 1
        distances = np.linalg.norm(vectors - vector, axis=1)
        reported = [row.distance for row in point_rows]
        assert np.allclose(
            reported, distances[neighbours], rtol=1e-12, atol=0
        ) and reported == sorted(reported)
        hits += (distances[neighbours] <= np.partition(distances, k)[k]).sum()
    assert hits >= 0.9 * len(rows)
