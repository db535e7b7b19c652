"""Standard datasets and models loaded from an export and shared across plans."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from segmentry.clustering.labelling import assign_clusters
from segmentry.jobs.segmentation import ACTIVITY_KS
from segmentry.operators.points import valid_points
from segmentry.operators.scaling import fit_spaces
from segmentry.operators.users import VISIBILITY, user_features
from segmentry.sources.models import ActivityModel
from segmentry.sources.tables import POINT_WIDTH, Export
from segmentry.workspace import checkpoint

# The standard activity segmentation has four clusters over Reputation, Views and UpVotes.
ACTIVITY_MASK = VISIBILITY
ACTIVITY_WIDTH = 3
ACTIVITY_K = 4


class ActivityDataset:
    """The users dump in the standard activity feature space, parsed once. Lines with an invalid feature are dropped.

    Keyword arguments specify additional attributes to extract, e.g. ``created="CreationDate"``.
    """

    def __init__(self, export: Export, **extra: str):
        self._export = export
        users = checkpoint(
            user_features(
                export.table("users_dump"), ACTIVITY_MASK, on_error="drop", **extra
            )
        )
        self.space = fit_spaces(users, [ACTIVITY_MASK])[ACTIVITY_MASK]
        self.points = self.space.points(users)

    def model(self) -> ActivityModel:
        """Return the standard model: the analysts' centroids with scaling fitted on the dump."""
        return ActivityModel(
            self.space, self._export.centroids(ACTIVITY_MASK, ACTIVITY_K)
        )

    def segments(self) -> DataFrame:
        """Return the points with their ``cluster`` and ``distance`` under the standard model."""
        return assign_clusters(self.points, self.model().centroids)


def standard_model(export: Export) -> ActivityModel:
    """Return the same model as ``ActivityDataset.model``, for plans that do not need the dump's points."""
    centroids = export.centroids(ACTIVITY_MASK, ACTIVITY_K)
    return ActivityModel.scaled_to(export.table("users_dump"), ACTIVITY_MASK, centroids)


def language_centroids(export: Export) -> np.ndarray:
    """Return the analysts' centroids for the three language segments."""
    return export.centroids("language", 3)


def wide_points(export: Export) -> DataFrame:
    """Return the rows of ``user_points`` that are valid for clustering."""
    return valid_points(export.table("user_points"), POINT_WIDTH)


def wide_models(export: Export) -> dict[int, np.ndarray]:
    """Return the analysts' centroids for ``user_points``, keyed by k."""
    return {k: export.centroids("points", k) for k in ACTIVITY_KS}
