"""Parsing and encoding of escaped post tag lists, such as ``&lt;Java&gt;&lt;php&gt;``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_remove,
    coalesce,
    lit,
    lower,
    regexp_extract_all,
    transform,
)

# The tags of a language profile vector, in coordinate order.
LANGUAGES = ("scala", "java", "php")

# Captures one tag: the text between an escaped opening bracket and the next closing bracket.
TAG_PATTERN = r"(?s)&lt;(.*?)&gt"


def tag_list(text: Column) -> Column:
    """Parse a Tags value into lowercase tags, preserving order and duplicates. NULL yields an empty array."""
    return transform(
        regexp_extract_all(coalesce(text, lit("")), lit(TAG_PATTERN), 1), lower
    )


def tag_set(tags: Column | str) -> Column:
    """Deduplicate a tag array and drop empty tags."""
    return array_remove(array_distinct(tags), "")


def multi_hot(tags: Column | str, vocabulary: Sequence[str] = LANGUAGES) -> Column:
    """Multi-hot encode a tag array: 1.0 for each vocabulary entry with an exact match, otherwise 0.0."""
    return array(*[array_contains(tags, entry).cast("double") for entry in vocabulary])
