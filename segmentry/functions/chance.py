"""Hash-based random numbers that are deterministic per row, so retries and repartitioning do not change them."""

from __future__ import annotations

import math
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, shiftrightunsigned, xxhash64

DEFAULT_SEED = 42
UNIFORM_BITS = 52
# The Poisson(1) tail probability beyond this count is smaller than the resolution of the uniform values.
MAX_POISSON_COUNT = 18


def uniform(seed: int, *key_columns: Column | str) -> Column:
    """Hash the seed and key columns to a uniform value in the open interval (0, 1)."""
    return (
        shiftrightunsigned(xxhash64(lit(seed), *key_columns), 64 - UNIFORM_BITS) + 0.5
    ) / 2.0**UNIFORM_BITS


def bootstrap_count(uniform_column: str) -> Column:
    """Convert a ``uniform`` column to a Poisson(1) count, the row's multiplicity in a bootstrap resample."""
    cdf = accumulate(
        math.exp(-1) / math.factorial(count) for count in range(MAX_POISSON_COUNT)
    )
    cases = " ".join(
        f"WHEN {uniform_column} <= {threshold!r}D THEN {count}"
        for count, threshold in enumerate(cdf)
    )
    return expr(f"CASE {cases} ELSE {MAX_POISSON_COUNT} END")
