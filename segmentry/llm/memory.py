"""Helpers for reducing memory usage outside the JVM heap, which Spark neither limits nor spills."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import SparkSession

ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
SLICE_BYTES = 2 << 20


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to ``SLICE_BYTES``, unless the session already sets a byte limit."""
    if spark.conf.get(ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_KEY, SLICE_BYTES)


def release_memory() -> None:
    """Release memory freed by Arrow and NumPy to the OS. Neither can reuse memory retained by the other's allocator."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()
