"""End-to-end jobs that turn raw dumps into saved segmentations, with one model per mask and k."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import date
from functools import partial
from typing import Literal

import numpy as np
from numpy.typing import ArrayLike
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_max, coalesce, col, concat, lit

from segmentry.bounded import nested_literal
from segmentry.clustering.kmeans import (
    DEFAULT_STOP,
    Model,
    StopRule,
    fit_each,
    fit_each_sequentially,
)
from segmentry.clustering.labelling import assign_by_mask
from segmentry.clustering.seeding import draw_vectors, rows_to_centroids
from segmentry.clustering.training import ModelKey, TrainingSet
from segmentry.functions.chance import DEFAULT_SEED
from segmentry.functions.masks import ModelName
from segmentry.functions.tags import LANGUAGES
from segmentry.functions.vectors import numbered_column_names, shares, unpack_vector
from segmentry.operators.legacy_profiles import folded_profiles
from segmentry.operators.posts import question_flags, questions
from segmentry.operators.profiles import profiles_by_mask, tag_counts
from segmentry.operators.scaling import (
    ActivitySpace,
    Bounds,
    fit_spaces,
    points_by_mask,
)
from segmentry.operators.skew import skew_join
from segmentry.operators.users import AS_OF, VISIBILITY, VOTING, OnError, user_features
from segmentry.sources.dumps import read_dump
from segmentry.sources.files import fingerprint
from segmentry.sources.layouts import LAYOUTS, Layout, read_model
from segmentry.sources.models import ActivityModel
from segmentry.workspace import checkpoint, run_concurrently, checkpoint_to_parquet

# Default masks and values of k for the activity job.
ACTIVITY_MASKS = (VISIBILITY, VOTING)
ACTIVITY_KS = (3, 4, 5, 6)
ALL_LANGUAGES = "111"


@dataclass(frozen=True)
class FitOptions:
    """Options for fitting models.

    ``starts`` returns the initial centroids for a mask and k; if unset, distinct vectors are sampled with ``seed``.
    ``sequential`` selects the legacy update order.
    """

    starts: Callable[[str, int], ArrayLike] | None = None
    seed: int = DEFAULT_SEED
    stop: StopRule = DEFAULT_STOP
    sequential: bool = False


DEFAULT_FIT_OPTIONS = FitOptions()


@dataclass(frozen=True)
class Provenance:
    """The provenance of a run's points: the ``settings`` that produced them and the scaling of each mask."""

    settings: Mapping[str, object] = field(default_factory=dict)
    spaces: Mapping[str, ActivitySpace] = field(default_factory=dict)

    def of(self, mask: str, k: int, options: FitOptions) -> dict:
        """Return all the parameters that determine one model, in the form saved alongside it."""
        init = (
            np.asarray(options.starts(mask, k), float).tolist()
            if options.starts
            else f"seed {options.seed}"
        )
        scaling = asdict(self.spaces[mask].bounds) if mask in self.spaces else {}
        return {
            **self.settings,
            "start": init,
            **asdict(options.stop),
            "sequential": options.sequential,
            **scaling,
        }

    def refuse_other_run(self, output: Layout, options: FitOptions) -> None:
        """When resuming, raise if the provenance of any saved model does not match this run."""
        for mask, k in output.models() if output.resumes else []:
            saved = output.read_origin(mask, k)
            for name, value in self.of(mask, k, options).items():
                if saved.get(name) != value:
                    raise ValueError(
                        f"cannot resume: model {mask}/{k} has {name} {saved.get(name)}, not {value}"
                    )


@dataclass(frozen=True)
class Segmentation:
    """The models fitted by a run and the points for their masks. Excludes models saved by earlier runs."""

    points: DataFrame | None
    models: Mapping[ModelName, Model]

    def assignments(self) -> DataFrame:
        """Return the cluster assignments, with one row per model and point.

        Adds ``k``, ``passes`` and ``converged``, and the point's ``cluster``, ``distance`` and ``centroid``.
        """
        if not self.models:
            raise ValueError(
                "this run fitted nothing; read the saved assignments through their layout"
            )
        summaries = [
            {
                "k": k,
                "passes": model.passes,
                "converged": model.converged,
                "centroids": model.centroids.tolist(),
            }
            for (_, k), model in self.models.items()
        ]
        schema = "array<struct<k: int, passes: int, converged: boolean, centroids: array<array<double>>>>"
        summary = nested_literal(summaries, schema)[col("model")]
        columns = {"centroid": summary["centroids"][col("cluster")]} | {
            name: summary[name] for name in ("passes", "converged")
        }
        labelled = assign_by_mask(
            self.points, {name: model.centroids for name, model in self.models.items()}
        )
        return labelled.withColumns({"k": summary["k"], **columns}).drop("model")


EMPTY_SEGMENTATION = Segmentation(None, {})


def cluster_users(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    masks: Sequence[str] = ACTIVITY_MASKS,
    ks: Sequence[int] = ACTIVITY_KS,
    *,
    as_of: date = AS_OF,
    on_error: OnError = "fail",
    layout: Literal["text", "parquet"] = "text",
    options: FitOptions = DEFAULT_FIT_OPTIONS,
) -> Segmentation:
    """Segment the users in a text dump by activity, and save a model for each mask and k.

    The text layout fails if the output already exists. The Parquet layout resumes: given the same dump and
    options, it fits only the missing models, and it fails if either differs.
    """
    output = LAYOUTS[layout](spark, output_path)
    pending = output.pending(model_names(masks, ks))
    provenance = Provenance(
        {
            "dump": fingerprint(spark, input_path),
            "as_of": as_of.isoformat(),
            "on_error": on_error,
        }
    )
    provenance.refuse_other_run(output, options)
    if not pending:
        return EMPTY_SEGMENTATION
    masks = [mask for mask, _ in pending]
    users = checkpoint(
        user_features(
            read_dump(spark, input_path), *masks, as_of=as_of, on_error=on_error
        )
    )
    spaces = fit_spaces(users, masks)
    return fit_and_save(
        points_by_mask(users, spaces),
        pending,
        output,
        options,
        replace(provenance, spaces=spaces),
    )


def cluster_askers(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    masks: Sequence[str] | None = None,
    ks: Sequence[int] = (3,),
    *,
    vocabulary: Sequence[str] = LANGUAGES,
    legacy_profiles: bool = False,
    layout: Literal["text", "parquet"] = "text",
    options: FitOptions = DEFAULT_FIT_OPTIONS,
) -> Segmentation:
    """Segment the askers in a text dump of posts by their tags, and save a model for each mask and k.

    Masks select tags from ``vocabulary``, and the default selects all of them. ``legacy_profiles`` uses the legacy
    order-dependent merge of each asker's questions, which is defined for the three languages only.
    """
    masks = masks or ["1" * len(vocabulary)]
    if legacy_profiles and (tuple(vocabulary), list(masks)) != (
        LANGUAGES,
        [ALL_LANGUAGES],
    ):
        raise ValueError(f"legacy profiles cover exactly {', '.join(LANGUAGES)}")
    output = LAYOUTS[layout](spark, output_path)
    pending = output.pending(model_names(masks, ks))
    provenance = Provenance(
        {
            "dump": fingerprint(spark, input_path),
            "vocabulary": list(vocabulary),
            "legacy": legacy_profiles,
        }
    )
    provenance.refuse_other_run(output, options)
    if not pending:
        return EMPTY_SEGMENTATION
    lines = read_dump(spark, input_path, numbered=legacy_profiles)
    points = (
        build_legacy_interest_points(lines)
        if legacy_profiles
        else build_interest_points(lines, masks, vocabulary)
    )
    return fit_and_save(points, pending, output, options, provenance)


def load_activity_model(layout: Layout, mask: str, k: int) -> ActivityModel | None:
    """Load a model saved by ``cluster_users`` with its original scaling. Returns None if no scaling was recorded."""
    centroids = read_model(layout, mask, k)
    provenance = layout.read_origin(mask, k)
    if "low" not in provenance:
        return None
    space = ActivitySpace(
        mask, Bounds(tuple(provenance["low"]), tuple(provenance["high"]))
    )
    return ActivityModel(space, centroids, date.fromisoformat(provenance["as_of"]))


def flat_assignment_columns(width: int) -> list[Column]:
    """Return the flattened columns of an assignment: f0, f1, ..., then ``cluster``, then c0, c1, ..."""
    return [
        *unpack_vector("features", numbered_column_names("f", width)),
        col("cluster"),
        *unpack_vector("centroid", numbered_column_names("c", width)),
    ]


def model_names(masks: Sequence[str], ks: Sequence[int]) -> list[ModelName]:
    """Return every distinct (mask, k) combination."""
    if not masks or not ks or min(ks) < 1:
        raise ValueError(
            "a run needs at least one mask and one k, and every k is at least 1"
        )
    return list(dict.fromkeys((mask, k) for mask in masks for k in ks))


def build_activity_points(
    users_dump: DataFrame,
    masks: Sequence[str],
    as_of: date = AS_OF,
    on_error: OnError = "drop",
    **extra_columns: str,
) -> DataFrame:
    """Build one row per user line and ``mask``, with unscaled columns and scaled ``features``. Parses the dump once."""
    users = checkpoint(
        user_features(
            users_dump, *masks, as_of=as_of, on_error=on_error, **extra_columns
        )
    )
    return points_by_mask(users, fit_spaces(users, masks))


def build_interest_points(
    posts_dump: DataFrame, masks: Sequence[str], vocabulary: Sequence[str] = LANGUAGES
) -> DataFrame:
    """Build one row per asker and ``mask``, with the percentage profile as ``features``. Parses the dump once."""
    asker_counts = checkpoint(tag_counts(questions(posts_dump), vocabulary))
    return profiles_by_mask(asker_counts, list(dict.fromkeys(masks)), vocabulary)


def build_legacy_interest_points(posts_dump: DataFrame) -> DataFrame:
    """Like ``build_interest_points`` for the three languages, but with the legacy profile. Requires ``line_no``."""
    return checkpoint(folded_profiles(question_flags(posts_dump))).withColumn(
        "mask", lit(ALL_LANGUAGES)
    )


def build_combined_points(
    users_dump: DataFrame, posts_dump: DataFrame, mask: str = VISIBILITY
) -> DataFrame:
    """Concatenate each user line's scaled activity features with its language shares, which sum to 1 or 0.

    The join key for a post's owner is the user's Id, not the AccountId. The resulting ``mask`` concatenates both masks.
    """
    asker_counts = tag_counts(questions(posts_dump)).filter(array_max("counts") > 0)
    language_shares = shares("counts", len(LANGUAGES), whole=1.0)
    interests = asker_counts.select(
        col("user_id").alias("owner"), language_shares.alias("interests")
    )
    joined = skew_join(
        build_activity_points(users_dump, [mask], owner="Id"),
        checkpoint(interests),
        "owner",
    )
    features = concat("features", coalesce("interests", lit([0.0] * len(LANGUAGES))))
    return checkpoint(
        joined.withColumns(
            {"features": features, "mask": lit(mask + ALL_LANGUAGES)}
        ).drop("interests")
    )


def fit_and_save(
    points: DataFrame,
    names: Sequence[ModelName],
    output: Layout,
    options: FitOptions = DEFAULT_FIT_OPTIONS,
    provenance: Provenance = Provenance(),
) -> Segmentation:
    """Fit the named models to the points for their ``mask``, and save them with their provenance."""
    models = {
        (mask, k): model for (mask, k), model in _fit_by_width(points, names, options)
    }
    centroids = {name: model.centroids for name, model in models.items()}
    save_models(
        points,
        centroids,
        output,
        {name: provenance.of(*name, options) for name in models},
    )
    return Segmentation(points, models)


def save_models(
    points: DataFrame,
    models: Mapping[ModelName, np.ndarray],
    output: Layout,
    provenance: Mapping[ModelName, Mapping] | None = None,
) -> None:
    """Label the points for all models in one scan, then save each model from its own partition."""
    labelled = assign_by_mask(points, models).select(
        "cluster", "user_id", "features", "model"
    )
    if len(models) > 1:
        labelled = checkpoint_to_parquet(labelled, ["model"])
    writes = [
        partial(
            output.save,
            *name,
            labelled.filter(col("model") == index),
            centroids,
            (provenance or {}).get(name),
        )
        for index, (name, centroids) in enumerate(models.items())
    ]
    run_concurrently(points.sparkSession, writes)


def _fit_by_width(
    points: DataFrame, names: Sequence[ModelName], options: FitOptions
) -> Iterator[tuple[ModelKey, Model]]:
    """Fit models grouped by feature count, so that each group shares a training set and its scans."""
    fit = fit_each_sequentially if options.sequential else fit_each
    for width in sorted({mask.count("1") for mask, _ in names}):
        keys = [ModelKey(mask, k) for mask, k in names if mask.count("1") == width]
        with TrainingSet(
            points,
            width,
            group_column="mask",
            groups=sorted({mask for mask, _ in keys}),
        ) as training:
            yield from fit(
                training, _init_centroids(training, keys, options), options.stop
            )


def _init_centroids(
    training: TrainingSet, keys: Sequence[ModelKey], options: FitOptions
) -> dict[ModelKey, ArrayLike]:
    if options.starts:
        return {key: options.starts(*key) for key in keys}
    samples = draw_vectors(training, max(k for _, k in keys), options.seed)
    return {
        ModelKey(mask, k): rows_to_centroids(samples[ModelKey(mask, 0)][:k])
        for mask, k in keys
    }
