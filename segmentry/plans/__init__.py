"""Predefined analyses of an export directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Plans that write data take an ``output`` path, which defaults to a new subdirectory of the shared directory.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from segmentry.plans import (
    alternatives,
    evaluation,
    features,
    ingestion,
    kmeans,
    quality,
    segmentations,
    segments,
    tags,
)


def catalogue() -> dict[str, Callable[..., DataFrame]]:
    """Return all plans, keyed by name."""
    return {
        name: plan
        for module in (
            ingestion,
            quality,
            features,
            tags,
            kmeans,
            segmentations,
            evaluation,
            segments,
            alternatives,
        )
        for name, plan in vars(module).items()
        if inspect.isfunction(plan)
        and plan.__module__ == module.__name__
        and not name.startswith("_")
    }
