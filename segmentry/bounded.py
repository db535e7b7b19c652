"""Helpers for transferring small datasets, such as models and reports, between Spark and the Python driver."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import from_json, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MAX_COLLECTED_ROWS = 100_000


def collect_with_limit(
    df: DataFrame, description: str, limit: int = MAX_COLLECTED_ROWS
) -> list[Row]:
    """Collect all rows to the driver. Raises ``ValueError`` instead of truncating if there are more than ``limit``."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"expected at most {limit} {description}")
    return rows


def collect_distinct_values(df: DataFrame, column: str) -> list:
    """Return the sorted distinct non-null values of a low-cardinality column, such as a year or a batch number."""
    distinct_df = df.select(column).dropna().distinct()
    return sorted(
        value for (value,) in collect_with_limit(distinct_df, f"values of {column}")
    )


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a single-partition DataFrame from Python rows, preserving their order."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    arrow_table = pa.Table.from_pylist(records, to_arrow_schema(struct_type))
    return spark.createDataFrame(arrow_table, struct_type).coalesce(1)


def nested_literal(value: Sequence | dict, data_type: str) -> Column:
    """Encode a nested Python value as a single literal to avoid one expression node per element."""
    return from_json(lit(json.dumps(value)), data_type)
