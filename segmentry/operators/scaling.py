"""Feature scaling and standardization."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    explode,
    isnull,
    lit,
    log1p,
    signum,
    stddev_pop,
    struct,
)

from segmentry.bounded import nested_literal
from segmentry.functions.vectors import coordinates_sql, double_sql
from segmentry.operators.users import (
    all_features_valid,
    feature_columns,
    select_features,
)


@dataclass(frozen=True)
class Bounds:
    """The minimum and maximum of each feature in a model's training data."""

    low: tuple[float, ...]
    high: tuple[float, ...]

    @classmethod
    def of(cls, df: DataFrame, exprs: Sequence[str]) -> Bounds:
        """Compute bounds of numeric columns or expressions in one aggregation. All bounds are 0 for empty input."""
        low, high = df.agg(*_min_max_aggregates(exprs)).first()
        return cls(
            tuple(value or 0.0 for value in low), tuple(value or 0.0 for value in high)
        )

    def scale(self, exprs: Sequence[str]) -> Column:
        """Return the vector of ``(x - min) / max``, with 0 where max is 0.

        Divides by the maximum rather than the range for compatibility with saved models.
        Out-of-bounds values are not clipped.
        """
        scaled = [
            f"({expr} - {double_sql(low)}) / {double_sql(high)}" if high else "0D"
            for expr, low, high in zip(exprs, self.low, self.high, strict=True)
        ]
        return F.expr(f"array({', '.join(scaled)})")

    def exceeded_by(self, exprs: Sequence[str]) -> Column:
        """Return whether any unscaled value is out of bounds."""
        out_of_bounds = [
            f"{expr} NOT BETWEEN {double_sql(low)} AND {double_sql(high)}"
            for expr, low, high in zip(exprs, self.low, self.high, strict=True)
        ]
        return F.expr(" OR ".join(out_of_bounds))


@dataclass(frozen=True)
class ActivitySpace:
    """A feature space defined by a subset of activity features and their scaling bounds."""

    mask: str
    bounds: Bounds

    @property
    def columns(self) -> list[str]:
        """The unscaled feature column names, in vector order."""
        return feature_columns(self.mask)

    def admits(self) -> Column:
        """Return whether a user has valid values for all selected features."""
        return all_features_valid(select_features(self.mask))

    def vector(self) -> Column:
        """Return a user's scaled feature vector."""
        return self.bounds.scale(self.columns)

    def points(self, users: DataFrame) -> DataFrame:
        """Filter to valid users and add their scaled vector as ``features``."""
        return users.filter(self.admits()).withColumn("features", self.vector())


def fit_spaces(users: DataFrame, masks: Sequence[str]) -> dict[str, ActivitySpace]:
    """Fit a feature space for each mask, computing bounds over the users whose selected features are all valid.

    A single aggregation covers any number of masks: users are grouped by which features are NULL (at most 64
    groups), and each mask merges the bounds of the groups that are valid for it.
    """
    columns = feature_columns(*masks)
    groups = (
        users.groupBy(*[isnull(column) for column in columns])
        .agg(*_min_max_aggregates(columns))
        .collect()
    )
    spaces = {}
    for mask in masks:
        dims = [columns.index(column) for column in feature_columns(mask)]
        valid_groups = [
            group for group in groups if all(group.low[dim] is not None for dim in dims)
        ]
        low = tuple(
            min((group.low[dim] for group in valid_groups), default=0.0) for dim in dims
        )
        high = tuple(
            max((group.high[dim] for group in valid_groups), default=0.0)
            for dim in dims
        )
        spaces[mask] = ActivitySpace(mask, Bounds(low, high))
    return spaces


def points_by_mask(users: DataFrame, spaces: Mapping[str, ActivitySpace]) -> DataFrame:
    """Return one row per feature space and valid user, with ``mask`` and ``features``, in a single scan.

    The spaces are exploded from an array literal, so the generated code does not grow with the number of spaces.
    """
    columns = feature_columns(*spaces)
    space_specs = [
        {
            "mask": mask,
            "dims": list(map(columns.index, space.columns)),
            **asdict(space.bounds),
        }
        for mask, space in spaces.items()
    ]
    schema = "array<struct<mask: string, dims: array<int>, low: array<double>, high: array<double>>>"
    exploded = users.withColumn("_raw", array(*columns)).withColumn(
        "_space", explode(nested_literal(space_specs, schema))
    )

    null_checks, scaled = [], []
    for dim in range(max(len(space.columns) for space in spaces.values())):
        idx, low, high = (
            f"get(_space.{field}, {dim})" for field in ("dims", "low", "high")
        )
        null_checks.append(f"({idx} IS NULL OR _raw[{idx}] IS NOT NULL)")
        scaled.append(f"coalesce(try_divide(_raw[{idx}] - {low}, {high}), 0D)")
    features = F.expr(f"slice(array({', '.join(scaled)}), 1, size(_space.dims))")
    return exploded.filter(" AND ".join(null_checks)).select(
        *users.columns, "_space.mask", features.alias("features")
    )


def scale_vectors(points: DataFrame, num_features: int) -> DataFrame:
    """Scale ``features`` using bounds computed from the same points."""
    exprs = coordinates_sql("features", num_features)
    return points.withColumn("features", Bounds.of(points, exprs).scale(exprs))


def log_standardize(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Apply a signed log transform, then standardize to zero mean and unit variance. Constant columns become 0."""
    transformed = df.withColumns(
        {column: signum(column) * log1p(F.abs(column)) for column in columns}
    )
    summaries = [
        struct(avg(column), stddev_pop(column), F.min(column) < F.max(column)).alias(
            column
        )
        for column in columns
    ]
    standardized = {
        column: (col(column) - mean) / stddev if has_variance and stddev else lit(0.0)
        for column, (mean, stddev, has_variance) in zip(
            columns, transformed.agg(*summaries).first()
        )
    }
    return transformed.withColumns(standardized)


def _min_max_aggregates(exprs: Sequence[str]) -> list[Column]:
    return [
        F.expr(f"array({', '.join(f'{agg_func}({expr})' for expr in exprs)})").alias(
            name
        )
        for agg_func, name in (("min", "low"), ("max", "high"))
    ]
