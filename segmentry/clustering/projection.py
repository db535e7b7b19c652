"""Principal component analysis (PCA)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, expr, lit, zip_with

from segmentry.bounded import nested_literal
from segmentry.clustering.blocks import pack_blocks, sum_blocks
from segmentry.functions.kernels import weighted_moments
from segmentry.functions.vectors import MAX_UNROLLED_WIDTH, coordinates_sql, double_sql


@dataclass(frozen=True, eq=False)
class PrincipalComponents:
    """A fitted PCA model: the ``mean``, the principal ``axes`` as rows and their ``variances``, largest first."""

    mean: np.ndarray
    axes: np.ndarray
    variances: np.ndarray

    @classmethod
    def from_moments(
        cls, moments: np.ndarray, origin: np.ndarray
    ) -> PrincipalComponents:
        """Build a model from summed ``weighted_moments``. Each axis's largest-magnitude loading is made positive."""
        normalised = moments / (moments[0, 0] or 1.0)
        offset = normalised[0, 1:]
        variances, eigenvectors = np.linalg.eigh(
            normalised[1:, 1:] - np.outer(offset, offset)
        )
        axes = eigenvectors.T[::-1]
        dominant_loadings = axes[np.arange(len(axes)), np.abs(axes).argmax(axis=1)]
        return cls(
            origin + offset,
            axes * np.sign(dominant_loadings)[:, None],
            np.maximum(variances[::-1], 0.0),
        )

    @classmethod
    def of(cls, points: DataFrame, width: int) -> PrincipalComponents:
        """Fit PCA on ``features`` in one scan. Taking moments about a data point avoids catastrophic cancellation."""
        first_row = points.select("features").first()
        origin = np.array(first_row.features) if first_row else np.zeros(width)
        weighted_df = points.withColumns({"slot": lit(0), "weight": lit(1.0)})
        moments = sum_blocks(
            pack_blocks(weighted_df, width),
            width,
            points.rdd.getNumPartitions(),
            lambda slot, vectors, weights: weighted_moments(vectors, weights, origin),
            (width + 1, width + 1),
        )
        return cls.from_moments(moments, origin)

    def explained(self, num_components: int) -> float | None:
        """Return the explained variance ratio of the leading components, or None if the total variance is zero."""
        total_variance = self.variances.sum()
        return (
            float(self.variances[:num_components].sum() / total_variance)
            if total_variance
            else None
        )

    def project(self, points: DataFrame, num_components: int) -> DataFrame:
        """Project each centred vector onto the leading components, adding columns ``pc1``, ``pc2`` and so on."""
        axes = enumerate(self.axes[:num_components], start=1)
        return points.withColumns(
            {f"pc{index}": self._along(axis) for index, axis in axes}
        )

    def _along(self, axis: np.ndarray) -> Column:
        if len(axis) <= MAX_UNROLLED_WIDTH:
            terms = zip(
                coordinates_sql("features", len(axis)),
                map(double_sql, self.mean),
                map(double_sql, axis),
            )
            return expr(
                " + ".join(
                    f"({value} - {mean}) * {loading}" for value, mean, loading in terms
                )
            )
        centred = zip_with(
            "features",
            nested_literal(self.mean.tolist(), "array<double>"),
            lambda x, mean: x - mean,
        )
        products = zip_with(
            centred,
            nested_literal(axis.tolist(), "array<double>"),
            lambda x, loading: x * loading,
        )
        return aggregate(products, lit(0.0), lambda acc, x: acc + x)
