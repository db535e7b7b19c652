"""Summary statistics for selecting and scaling activity features."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    avg,
    col,
    count,
    count_if,
    expr,
    inline,
    isnull,
    lit,
    percentile_approx,
    stddev_pop,
    struct,
)

from segmentry.operators.ranks import average_rank, percent_rank, with_ranks
from segmentry.operators.users import ALL_FEATURES, unpivot_features, select_features

# The rank error of an estimate is at most the number of values divided by this.
QUANTILE_ACCURACY = 10_000


def describe_features(users: DataFrame, mask: str = ALL_FEATURES) -> DataFrame:
    """Compute summary statistics per ``feature`` in a single aggregation. NULL values are counted in ``n_bad``."""
    summaries = [
        struct(
            lit(feature.attribute).alias("feature"),
            count(feature.column).alias("n"),
            count_if(isnull(feature.column)).alias("n_bad"),
            count_if(col(feature.column) == 0).alias("n_zero"),
            F.min(feature.column).alias("min_value"),
            F.max(feature.column).alias("max_value"),
            avg(feature.column).alias("mean_value"),
            stddev_pop(feature.column).alias("stddev_value"),
        )
        for feature in select_features(mask)
    ]
    return users.agg(array(*summaries).alias("summaries")).select(inline("summaries"))


def feature_quantiles(
    users: DataFrame, percentiles: Sequence[int], mask: str = ALL_FEATURES
) -> DataFrame:
    """Compute an ``estimate`` per ``feature`` and ``percent`` using mergeable sketches. Omits all-NULL features."""
    sketch = percentile_approx(
        "value", [percentile / 100 for percentile in percentiles], QUANTILE_ACCURACY
    )
    return (
        unpivot_features(users, mask)
        .dropna()
        .groupBy("feature")
        .agg(
            count("*").alias("n"),
            lit(list(percentiles)).alias("percent"),
            sketch.alias("estimate"),
        )
        .select("feature", "n", inline(arrays_zip("percent", "estimate")))
        .select("feature", "percent", "n", "estimate")
    )


def rank_scale(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace each column with its exact percentile rank in [0, 1]."""
    ranked = with_ranks(df, columns, percent_rank())
    return ranked.withColumns(
        {column: col(f"{column}_rank") for column in columns}
    ).select(df.columns)


def correlations(users: DataFrame, mask: str = ALL_FEATURES) -> DataFrame:
    """Compute the ``pearson`` and ``spearman`` correlation of each feature pair, or NULL if either is constant."""
    features = select_features(mask)
    columns = [feature.column for feature in features]

    def safe_corr(a: str, b: str) -> Column:
        has_variance = f"min({a}) < max({a}) AND min({b}) < max({b})"
        return expr(
            f"if({has_variance}, try_divide(covar_pop({a}, {b}), stddev_pop({a}) * stddev_pop({b})), NULL)"
        )

    pairs = [
        struct(
            lit(a.attribute).alias("feature_a"),
            lit(b.attribute).alias("feature_b"),
            count("*").alias("n"),
            safe_corr(a.column, b.column).alias("pearson"),
            safe_corr(f"{a.column}_rank", f"{b.column}_rank").alias("spearman"),
        )
        for a, b in combinations(features, 2)
    ]
    ranked = with_ranks(users.select(*columns), columns, average_rank())
    return ranked.agg(array(*pairs).alias("pairs")).select(inline("pairs"))
