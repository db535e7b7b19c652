"""Parse user lines into numeric activity features."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    format_string,
    greatest,
    isnull,
    lit,
    raise_error,
    when,
    year,
)

from segmentry.functions.masks import apply_mask
from segmentry.functions.values import days_before, is_non_empty, to_day, to_number
from segmentry.operators.attributes import extract_attributes
from segmentry.operators.columns import with_columns_evaluated_once

OnError = Literal["fail", "drop"]


@dataclass(frozen=True)
class Feature:
    """Maps an attribute of a user line to a numeric column."""

    attribute: str
    column: str
    is_date: bool = False

    @property
    def text_column(self) -> str:
        """The name of the column that holds the raw string value."""
        return f"{self.column}_text"

    def value(self, as_of: date) -> Column:
        """Parse a number, or a date as days before ``as_of``. Returns 0 if missing or empty, and NULL if invalid."""
        text = col(self.text_column)
        return when(
            is_non_empty(text),
            days_before(as_of, text) if self.is_date else to_number(text),
        ).otherwise(0.0)

    def complaint(self) -> Column:
        """Build the error message for an invalid value of this feature."""
        return format_string(
            f"bad {self.attribute} value '%s' for AccountId %s",
            self.text_column,
            "user_id",
        )


# The activity features, in the order of a mask's digits.
FEATURES = (
    Feature("Reputation", "reputation"),
    Feature("CreationDate", "account_age_days", is_date=True),
    Feature("LastAccessDate", "idle_days", is_date=True),
    Feature("Views", "views"),
    Feature("UpVotes", "up_votes"),
    Feature("DownVotes", "down_votes"),
)

# Common feature masks and the reference date for date features.
ALL_FEATURES = "111111"
COUNTERS = "100111"
DATES = "011000"
VISIBILITY = "100110"
VOTING = "100011"
AS_OF = date(2016, 12, 25)

UNKNOWN_COHORT = -1


def select_features(*masks: str) -> tuple[Feature, ...]:
    """Return the features selected by any of the masks, in mask order."""
    selected = {feature for mask in masks for feature in apply_mask(mask, FEATURES)}
    return tuple(feature for feature in FEATURES if feature in selected)


def feature_columns(*masks: str) -> list[str]:
    """Return the column names of the selected features."""
    return [feature.column for feature in select_features(*masks)]


def parse_features(
    lines: DataFrame, features: Sequence[Feature], as_of: date = AS_OF, **extra: str
) -> DataFrame:
    """Add ``user_id``, the ``extra`` attributes and each feature's raw and parsed values to every line."""
    text_columns = {feature.text_column: feature.attribute for feature in features}
    extracted = extract_attributes(lines, user_id="AccountId", **text_columns, **extra)
    return with_columns_evaluated_once(
        extracted, {feature.column: feature.value(as_of) for feature in features}
    )


def parse_user_lines(
    lines: DataFrame,
    features: Sequence[Feature] = FEATURES,
    as_of: date = AS_OF,
    **extra: str,
) -> DataFrame:
    """Apply ``parse_features`` and drop lines without an AccountId, such as XML prologs, root tags and blank lines."""
    return parse_features(lines, features, as_of, **extra).filter(col("user_id") != "")


def all_features_valid(features: Iterable[Feature]) -> Column:
    """Return a predicate that is true when all the given features parsed successfully."""
    return expr(" AND ".join(f"{feature.column} IS NOT NULL" for feature in features))


def fail_on_bad_value(users: DataFrame, features: Sequence[Feature]) -> DataFrame:
    """Validate parsed user lines. An invalid value fails the job with an error naming the attribute and account."""
    error_messages = [
        when(isnull(feature.column), feature.complaint()) for feature in features
    ]
    # Recheck user_id because Spark may evaluate this filter before the upstream user_id filter.
    is_invalid = is_non_empty(col("user_id")) & ~all_features_valid(features)
    return users.filter(
        when(
            is_invalid, raise_error(coalesce(*error_messages)).cast("boolean")
        ).otherwise(True)
    )


def user_features(
    lines: DataFrame,
    *masks: str,
    as_of: date = AS_OF,
    on_error: OnError = "fail",
    **extra: str,
) -> DataFrame:
    """Return one row per user line, with ``user_id``, the ``extra`` attributes and a column per selected feature.

    Only selected features are validated. With ``on_error="drop"``, a line is kept if it is valid for at least
    one mask, and its invalid features are NULL. Input columns other than ``raw_line`` are preserved.
    """
    if on_error not in ("fail", "drop"):
        raise ValueError(f"on_error is 'fail' or 'drop', not {on_error!r}")
    masks = masks or (ALL_FEATURES,)
    features = select_features(*masks)
    users = parse_user_lines(lines, features, as_of, **extra)
    if on_error == "fail":
        users = fail_on_bad_value(users, features)
    else:
        users = users.filter(
            greatest(
                lit(False),
                *[all_features_valid(select_features(mask)) for mask in masks],
            )
        )
    return users.drop("raw_line", *[feature.text_column for feature in features])


def unpivot_features(df: DataFrame, mask: str, *id_cols: str) -> DataFrame:
    """Unpivot to a row per user and selected feature, with ``id_cols``, ``feature`` (attribute name) and ``value``."""
    renamed = df.select(
        *id_cols, *[col(f.column).alias(f.attribute) for f in select_features(mask)]
    )
    return renamed.unpivot(list(id_cols), None, "feature", "value")


def cohort(creation_date: Column) -> Column:
    """Extract the sign-up year from a CreationDate value, falling back to ``UNKNOWN_COHORT``."""
    return coalesce(year(to_day(creation_date)), lit(UNKNOWN_COHORT))
