"""Strict type conversions for attribute strings. Each returns NULL for invalid input.

Spark's built-in casts are too lenient: they accept ``1d`` and ``NaN`` as numbers and ``2016`` as a date.
"""

from __future__ import annotations

import sys
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, datediff, lit, substring, when

NUMBER_PATTERN = r"\A *[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *\z"
INTEGER = r"\A-?[0-9]{1,18}\z"
DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"


def is_non_empty(text: Column) -> Column:
    """Return whether a value is neither NULL nor empty. The result is never NULL."""
    return coalesce(text, lit("")) != ""


def empty_to_null(text: Column) -> Column:
    """Replace empty strings with NULL, leaving other values unchanged."""
    return when(text != "", text)


def to_number(text: Column) -> Column:
    """Parse a finite decimal as a double. A sign, a fraction, an exponent and surrounding spaces are allowed."""
    number = text.try_cast("double")
    return when(
        text.rlike(NUMBER_PATTERN) & (F.abs(number) <= sys.float_info.max), number
    )


def to_integer(text: Column) -> Column:
    """Parse up to 18 digits, with an optional minus sign, as a bigint."""
    return when(text.rlike(INTEGER), text.try_cast("bigint"))


def to_day(text: Column) -> Column:
    """Parse a leading ``yyyy-MM-dd`` as a date, ignoring any time and time zone."""
    return when(text.rlike(DATE_PATTERN), substring(text, 1, 10).try_cast("date"))


def days_before(as_of: date, text: Column) -> Column:
    """Return the whole days from the parsed date to ``as_of``, as a double. Negative for dates after ``as_of``."""
    return datediff(lit(as_of.isoformat()).cast("date"), to_day(text)).cast("double")
