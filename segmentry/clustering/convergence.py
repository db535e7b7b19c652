"""Stopping criteria and convergence reporting for iterative fits that optimize a score."""

from __future__ import annotations

import warnings
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit


class NotConverged(RuntimeWarning):
    """Warning issued when a fit reaches its pass limit before converging."""


@dataclass(frozen=True)
class FitOutcome:
    """The number of ``passes`` a fit ran, and whether it ``converged`` within the pass limit."""

    passes: int
    converged: bool

    def reported(self, description: str) -> FitOutcome:
        """Warn if the fit did not converge, and return ``self``."""
        if not self.converged:
            warnings.warn(
                f"{description} was still improving after {self.passes} passes",
                NotConverged,
                stacklevel=3,
            )
        return self

    def added_to(self, model: DataFrame) -> DataFrame:
        """Add ``passes`` and ``converged`` columns to a model DataFrame so they are saved with it."""
        return model.withColumns(
            {"passes": lit(self.passes), "converged": lit(self.converged)}
        )


@dataclass(frozen=True)
class GainRule:
    """Stopping criterion: a fit has converged when a pass improves its score by at most ``min_gain``."""

    min_gain: float
    max_passes: int = 300

    def __post_init__(self) -> None:
        if self.max_passes < 1:
            raise ValueError("a fit takes at least one pass")

    def ends(self, outcome: FitOutcome) -> bool:
        """Return whether the fit has converged or reached the pass limit."""
        return outcome.converged or outcome.passes >= self.max_passes


NOT_STARTED = FitOutcome(0, False)
