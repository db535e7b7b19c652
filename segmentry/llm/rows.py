"""Lookup join helpers for DataFrames with arbitrary column names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import sha2, struct, substring, unhex

from segmentry.operators.skew import skew_join


def text_digest(text: Column | str) -> Column:
    """Return a 128-bit digest for grouping duplicates without shuffling the text. Nulls are preserved."""
    return unhex(substring(sha2(text, 256), 1, 32))


def left_join_as_struct(
    df: DataFrame, join_key: Column, lookup: DataFrame
) -> DataFrame:
    """Left join ``df`` to ``lookup`` on ``join_key``, nesting its columns in a ``row`` struct to avoid name clashes."""
    return skew_join(
        df.select(struct("*").alias("row"), join_key.alias("key")), lookup, "key"
    )
