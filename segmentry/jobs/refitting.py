"""Training jobs that build on saved state: a resumable checkpointed fit and a warm-started yearly refit."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from segmentry.bounded import (
    collect_with_limit,
    collect_distinct_values,
    create_small_df,
)
from segmentry.clustering.kmeans import (
    DEFAULT_STOP,
    Model,
    StopRule,
    validate_initial_centroids,
    fit_all,
    shift,
)
from segmentry.clustering.training import ModelKey, ClusterTotals, TrainingSet
from segmentry.functions.kernels import nearest_centres, totals_by_label
from segmentry.functions.tags import LANGUAGES
from segmentry.operators.posts import questions_with_year
from segmentry.operators.profiles import cumulative_profiles, tag_counts
from segmentry.sources.journal import Journal
from segmentry.sources.models import write_centroids
from segmentry.workspace import checkpoint

PASS_LOG_SCHEMA = (
    "pass_no int, cost double, n_moved bigint, shift double, converged boolean, "
    "old_centroids array<array<double>>, centroids array<array<double>>"
)

# Early years have few, regular profiles. Many are equidistant from two centroids, and rounding must not break ties.
YEARLY_TIE_TOLERANCE = 1e-9


def fit_with_checkpoints(
    training: TrainingSet,
    initial_centroids: ArrayLike,
    path: str,
    stop_rule: StopRule = DEFAULT_STOP,
) -> tuple[Model, DataFrame]:
    """Run Lloyd's algorithm, checkpointing the centroids and a log row under ``path`` after each pass.

    Calling it again with the same path resumes from the last completed pass. Returns the model and the full log.
    Labels are not stored: reassigned points are found by labelling with both the previous and current centroids.
    """
    spark = training.distinct.sparkSession
    journal = Journal(spark, path)
    model = Model(validate_initial_centroids(initial_centroids, training.width))
    old_centroids = None
    if journal.entries:
        saved_passes = sorted(
            collect_with_limit(
                journal.read(PASS_LOG_SCHEMA, *journal.entries), "saved passes"
            )
        )
        if not np.array_equal(saved_passes[0].old_centroids, model.centroids):
            raise ValueError(f"{path} holds the passes of a fit from another start")
        last = saved_passes[-1]
        model = Model(np.array(last.centroids), last.pass_no, last.converged)
        old_centroids = np.array(last.old_centroids)
    while not stop_rule.ends(model):
        totals, n_reassigned = _compute_totals_and_reassignments(
            training, model.centroids, old_centroids
        )
        model, old_centroids = model.moved_to(totals.means, stop_rule), model.centroids
        metrics = (
            model.passes,
            totals.cost,
            n_reassigned,
            shift(old_centroids, model.centroids),
            model.converged,
        )
        row = (*metrics, old_centroids.tolist(), model.centroids.tolist())
        journal.write(
            f"pass-{model.passes}", create_small_df(spark, [row], PASS_LOG_SCHEMA)
        )
    return model, journal.read(PASS_LOG_SCHEMA, *journal.entries)


def refit_yearly(
    posts_dump: DataFrame,
    initial_centroids: ArrayLike,
    output_dir: str,
    vocabulary: Sequence[str] = LANGUAGES,
    stop_rule: StopRule = DEFAULT_STOP,
) -> Iterator[tuple[int, Model, ClusterTotals]]:
    """Fit the cumulative profiles for each year that has questions, warm-starting from the previous year's model.

    Warm-starting keeps cluster IDs comparable over time. Models are saved in ``<output_dir>/<year>``, and the dump is
    parsed once for all years.
    """
    dated_questions = questions_with_year(posts_dump).filter(col("year").isNotNull())
    yearly_counts = checkpoint(
        tag_counts(dated_questions, vocabulary, by=["user_id", "year"])
    )
    years = collect_distinct_values(yearly_counts, "year")
    points = cumulative_profiles(yearly_counts, years, len(vocabulary))
    with TrainingSet(
        points, len(vocabulary), group_column="year", groups=years, weight_column="n"
    ) as training:
        for year in years:
            key = ModelKey(year)
            model = fit_all(
                training, {key: initial_centroids}, stop_rule, YEARLY_TIE_TOLERANCE
            )[key]
            write_centroids(
                posts_dump.sparkSession,
                f"{output_dir}/{year}",
                "language",
                [model.centroids],
            )
            yield year, model, training.totals(
                {key: model.centroids}, YEARLY_TIE_TOLERANCE
            )[key]
            initial_centroids = model.centroids


def _compute_totals_and_reassignments(
    training: TrainingSet, centroids: np.ndarray, old_centroids: np.ndarray | None
) -> tuple[ClusterTotals, int]:
    """Return one pass's cluster totals and the number of points assigned differently under ``old_centroids``."""

    def compute_partial_totals(
        slot: int, vectors: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        labels, distances = nearest_centres(vectors, centroids)
        reassigned = (
            True
            if old_centroids is None
            else labels != nearest_centres(vectors, old_centroids)[0]
        )
        return totals_by_label(
            labels,
            weights,
            [reassigned, 1.0, distances * distances, *vectors.T],
            len(centroids),
        )

    totals = training.sum(compute_partial_totals, (len(centroids), training.width + 3))
    return ClusterTotals.from_matrix(totals[:, 1:]), round(totals[:, 0].sum())
