"""Tests for the size limit on Arrow batches sent to Python workers."""

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit, repeat

from segmentry.llm.memory import (
    ARROW_BATCH_BYTES_KEY,
    SLICE_BYTES,
    limit_arrow_batch_size,
)


@pytest.mark.parametrize(
    ("chosen", "texts_per_batch"), [(None, 8), (SLICE_BYTES // 2, 4)]
)
def test_batch_size_defaults_to_slice_bytes_unless_configured(
    spark, chosen, texts_per_batch
):
    session = spark.newSession()
    if chosen:
        session.conf.set(ARROW_BATCH_BYTES_KEY, chosen)
    limit_arrow_batch_size(session)
    texts_df = session.range(0, 24, 1, 1).select(
        repeat(lit("x"), SLICE_BYTES // 8).alias("text")
    )
    sizes_df = texts_df.mapInArrow(
        lambda batches: (pa.record_batch({"n": [len(batch)]}) for batch in batches),
        "n bigint",
    )
    assert [row.n for row in sizes_df.collect()] == [texts_per_batch] * (
        24 // texts_per_batch
    )
