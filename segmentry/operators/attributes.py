"""Attribute parsing for raw dump lines.

Dumps contain one ``<row Name="value" ... />`` per line and are often malformed, so an XML parser would drop
rows. An attribute is any complete ``Name="value"`` pair found scanning left to right; all other text is
ignored. Names are case-sensitive, repeated names resolve to their last value, and values are not unescaped.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    coalesce,
    col,
    expr,
    lit,
    posexplode_outer,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    split,
    substring_index,
    transform,
    try_element_at,
    when,
)

from segmentry.operators.columns import with_columns_evaluated_once

NAME_PATTERN = r'[^\s="]++'
# The lookbehind prevents the regex from retrying at every character of a long token.
PAIR_PATTERN = rf'(?<![^\s="]){NAME_PATTERN}="[^"]*+"'

# Above this many attributes, one full scan of the line is faster than a separate search for each.
MAX_SEARCHES = 5
AMBIGUOUS_MATCH = ""


def extract_attributes(lines: DataFrame, **wanted: str) -> DataFrame:
    """Add a string column per keyword argument, e.g. ``user_id="AccountId"``. Missing attributes are NULL.

    The fast path searches by name, which skips most of ``raw_line`` and resolves nearly all lines. Ambiguous
    lines fall back to a full scan, which is also used for every line when many attributes are requested.
    """
    names = list(dict.fromkeys(wanted.values()))
    searches = [
        _search_attribute(name) if len(names) <= MAX_SEARCHES else lit(AMBIGUOUS_MATCH)
        for name in names
    ]
    searched = with_columns_evaluated_once(lines, {"_searched": array(*searches)})
    scanned = with_columns_evaluated_once(
        searched,
        {
            "_walked": when(
                array_contains("_searched", AMBIGUOUS_MATCH), _scan_attributes(names)
            )
        },
    )

    def get_value(idx: int) -> Column:
        search_clause = (
            f"""WHEN _walked IS NULL THEN substring_index(_searched[{idx}], '"', 1)"""
        )
        scan_clause = f"WHEN _walked[{idx}] != '' THEN substring(_walked[{idx}], 2)"
        return expr(f"CASE {search_clause} {scan_clause} END")

    values = {column: get_value(names.index(name)) for column, name in wanted.items()}
    return scanned.withColumns(values).drop("_searched", "_walked")


def has_attributes() -> Column:
    """Return whether ``raw_line`` contains at least one attribute."""
    return coalesce(col("raw_line").rlike(PAIR_PATTERN), lit(False))


def explode_attributes(lines: DataFrame) -> DataFrame:
    """Return one row per line and ``attribute`` name, with its last ``value`` and a ``repeated`` flag."""
    passthrough_columns = [column for column in lines.columns if column != "raw_line"]
    reversed_pairs = lines.select(
        *passthrough_columns,
        reverse(regexp_extract_all("raw_line", lit(PAIR_PATTERN), 0)).alias("pairs"),
    )
    with_names = reversed_pairs.withColumn(
        "names", transform("pairs", lambda pair: substring_index(pair, "=", 1))
    )
    pairs = (
        with_names.withColumn(
            "has_repeats", size(array_distinct("names")) < size("names")
        )
        .select(
            *passthrough_columns,
            "names",
            "has_repeats",
            posexplode_outer("pairs").alias("place", "pair"),
        )
        .filter(col("pair").isNotNull())
        .withColumn("attribute", expr("names[place]"))
    )
    return pairs.filter(
        "NOT has_repeats OR array_position(names, attribute) = place + 1"
    ).select(
        *passthrough_columns,
        "attribute",
        substring_index(substring_index("pair", '"', 2), '"', -1).alias("value"),
        expr(
            "has_repeats AND size(array_remove(names, attribute)) < size(names) - 1"
        ).alias("repeated"),
    )


def _search_attribute(name: str) -> Column:
    """Return the value and closing quote after the last ``name="``, NULL if absent, or ``AMBIGUOUS_MATCH``.

    The matched text could also be the end of another value. A match is unambiguous if it is the row's first
    attribute, or if the quote just before it does not follow ``=`` and so cannot be an opening quote.
    """
    prefix = f'{re.escape(name)}="'
    exact_name = rf'{prefix}(?<![^\s="]{prefix})'
    outside_values = rf'(?<=(?:[^=]"|\A {{0,4}}<row) {prefix})'
    matches = regexp_extract_all(
        "raw_line", lit(rf'{exact_name}(?:{outside_values}(?=([^"]*+")))?'), 1
    )
    return try_element_at(matches, lit(-1))


def _scan_attributes(names: Sequence[str]) -> Column:
    """Scan all pairs once and return each name's last value prefixed with ``=``, or an empty string if absent."""
    captures = "".join(f'{re.escape(name)}(=)"([^"]*+)"|' for name in names)
    line_pattern = (
        rf'\A(?:[\s="]*+(?:{captures}{NAME_PATTERN}(?:="[^"]*+")?+))*+[\s="]*+'
    )
    # Values never contain a double quote, so it is a safe delimiter.
    replacement = '"'.join(f"${2 * idx + 1}${2 * idx + 2}" for idx in range(len(names)))
    return split(regexp_replace("raw_line", line_pattern, replacement), '"')
