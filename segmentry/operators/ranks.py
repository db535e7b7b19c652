"""Exact ranks and medians without a global sort.

Rows are first counted per distinct value, which removes skew from very common values. The distinct values are
then range-partitioned, and each partition offsets its running total by the totals of the preceding partitions.
This avoids processing an entire feature or cluster in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    greatest,
    lit,
    spark_partition_id,
    struct,
    when,
)

from segmentry.operators.skew import fits_broadcast, skew_join
from segmentry.workspace import checkpoint


def value_distribution(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """For each ``value`` in a ``keys`` group, count equal (``n``), smaller (``below``) and all (``total``) rows."""
    counts = df.groupBy(*keys, "value").agg(count("*").alias("n"))
    partitioned = counts.repartitionByRange(*keys, "value")
    # Range boundaries are sampled, so checkpoint to ensure both reads below see the same partitioning.
    ranges = checkpoint(
        partitioned.withColumn("range", struct(*keys, spark_partition_id()))
    )
    group_window = Window.partitionBy(*keys)
    offsets = (
        ranges.groupBy(*keys, "range")
        .agg(F.sum("n").alias("n"))
        .select(
            "range",
            (F.sum("n").over(group_window.orderBy("range")) - col("n")).alias("offset"),
            F.sum("n").over(group_window).alias("total"),
        )
    )
    count_below = (
        col("offset")
        + F.sum("n").over(Window.partitionBy("range").orderBy("value"))
        - col("n")
    )
    return ranges.join(offsets, "range").select(
        *keys, "value", "n", count_below.alias("below"), "total"
    )


def percent_rank() -> Column:
    """Compute the fraction of other rows with a strictly smaller value from a ``value_distribution``."""
    return col("below") / greatest(col("total") - 1, lit(1))


def average_rank() -> Column:
    """Compute the 1-based rank from a ``value_distribution``, giving ties the mean of their ranks."""
    return col("below") + (col("n") + 1) / 2


def median() -> Column:
    """Aggregate a ``value_distribution`` to its median, averaging the two middle values for an even count."""
    cumulative_count = col("below") + col("n")
    lower = F.min(when(2 * cumulative_count >= col("total"), col("value")))
    upper = F.min(when(2 * cumulative_count > col("total"), col("value")))
    return lower / 2 + upper / 2


def with_ranks(df: DataFrame, columns: Sequence[str], rank_expr: Column) -> DataFrame:
    """Add ``<column>_rank`` per column using ``percent_rank()`` or ``average_rank()``. Scans ``df`` more than once."""
    values = df.select(*columns).unpivot([], None, "column", "value")
    ranks = checkpoint(
        value_distribution(values, ["column"]).select("column", "value", rank_expr)
    )
    can_broadcast = fits_broadcast(ranks)
    for column in columns:
        lookup = (
            ranks.filter(col("column") == column)
            .drop("column")
            .toDF(column, f"{column}_rank")
        )
        df = (
            df.join(broadcast(lookup), column)
            if can_broadcast
            else checkpoint(skew_join(df, lookup, column, "inner"))
        )
    return df
