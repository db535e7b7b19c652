"""Helper for adding expensive columns without re-evaluating them."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct


def with_columns_evaluated_once(
    df: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Add new columns that are evaluated once per row, regardless of how many downstream filters use them.

    Predicate pushdown copies projection expressions into each filter, but Spark does not do this for
    generator expressions.
    """
    row = struct(*[column.alias(name) for name, column in columns.items()])
    return df.select("*", inline(array(row)))
