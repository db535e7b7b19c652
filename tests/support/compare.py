"""Result assertions that ignore row order and tolerate floating-point rounding errors."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence

import duckdb
from pyspark.sql import DataFrame

from segmentry.sources.tables import SCHEMAS

SQL_TYPES = {"int": "INTEGER", "string": "VARCHAR"}


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual_rows = sorted(
        map(tuple, actual.collect() if isinstance(actual, DataFrame) else actual),
        key=_sort_key,
    )
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _values_match(
            actual_row, expected_row
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def assert_matches_sql(actual: DataFrame, query: str, data_dir: str) -> None:
    """Assert that the schema and rows match the result of a DuckDB query over the same export."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        expected = connection.sql(query)
        actual_schema = [
            (name, SQL_TYPES.get(dtype, dtype.upper())) for name, dtype in actual.dtypes
        ]
        assert actual_schema == list(zip(expected.columns, map(str, expected.types)))
        assert_same_rows(actual, expected.fetchall())


def _sort_key(row: tuple) -> tuple:
    native_values = [value.item() if hasattr(value, "item") else value for value in row]
    exact_key = [
        repr(value) for value in native_values if not isinstance(value, float | list)
    ]
    return exact_key, [round(value, 7) for value in row if isinstance(value, float)]


def _values_match(one: object, other: object) -> bool:
    if isinstance(one, list | tuple) and isinstance(other, list | tuple):
        return len(one) == len(other) and all(map(_values_match, one, other))
    if isinstance(one, float) and other is not None:
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-11)
    return one == other
