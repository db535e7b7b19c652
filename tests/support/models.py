"""Validation helpers for fitted and saved models that use random initialization."""

from __future__ import annotations

from collections.abc import Sequence
from pathlib import Path

import numpy as np

from tests.support import brute_force
from tests.support.compare import assert_same_rows


def read_text_lines(folder: Path) -> list[str]:
    """Read the lines of a Spark output directory, in part file order."""
    return [
        line
        for file in sorted(folder.glob("part-*"))
        for line in file.read_bytes().decode().split("\n")[:-1]
    ]


def read_centroids(base_dir: Path, mask: str, k: int) -> np.ndarray:
    """Read a model's centroids from the text layout."""
    return np.array(
        read_text_lines(base_dir / f"Centroid{mask}" / str(k)), dtype=float
    ).reshape(k, mask.count("1"))


def read_assignments(base_dir: Path, mask: str, k: int) -> list[tuple]:
    """Read a model's assignments from the text layout as ``(cluster, user_id, *features)`` tuples."""
    rows = []
    for line in read_text_lines(base_dir / mask / str(k)):
        assert line[0] + line[-1] == "()"
        cluster, rest = line[1:-1].split(",", 1)
        user_id, *features = rest.rsplit(",", mask.count("1"))
        rows.append((int(cluster), user_id, *map(float, features)))
    return rows


def assert_converged(vectors: np.ndarray, centroids: np.ndarray) -> None:
    """Assert that at least two clusters are non-empty and another centroid update would barely reduce the cost."""
    labels = brute_force.labels(vectors, centroids)
    assert len(set(labels)) >= 2
    assert (
        brute_force.within_cluster_cost(vectors, labels)
        >= 0.999 * brute_force.cost(vectors, centroids) - 1e-12
    )


def load_and_validate_model(
    base_dir: Path, mask: str, k: int, ids: Sequence[str], vectors: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Check that the text layout holds a converged model of exactly these points. Return its labels and centroids."""
    centroids = read_centroids(base_dir, mask, k)
    assert_converged(vectors, centroids)
    labels = brute_force.labels(vectors, centroids)
    assert_same_rows(read_assignments(base_dir, mask, k), zip(labels, ids, *vectors.T))
    return labels, centroids
