"""Binary block storage for repeated scans of high-dimensional vectors.

Converting rows to Arrow costs more than the computation in a pass, so rows are packed once into binary blocks.
Spark caches the blocks, and tasks read them back as matrices without any conversion.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from segmentry.functions.kernels import to_matrix, to_vectors

# Maximum number of partial results merged by one task or collected to the driver.
FAN_IN = 64

Statistic = Callable[[int, np.ndarray, np.ndarray], np.ndarray]
"""Maps a block's slot, vectors and weights to a partial aggregate that can be summed across blocks."""


def pack_blocks(df: DataFrame, width: int) -> DataFrame:
    """Pack ``slot``, ``features`` and ``weight`` rows into binary blocks, one per slot in each Arrow batch."""

    def to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slots = batch["slot"].to_numpy()
            columns = np.vstack(
                [batch["weight"].to_numpy(), to_matrix(batch["features"], width).T]
            )
            for slot in np.unique(slots):
                yield pa.record_batch(
                    {"slot": [slot], "block": [columns[:, slots == slot].tobytes()]}
                )

    return df.select("slot", "features", "weight").mapInArrow(
        to_blocks, "slot int, block binary"
    )


def sum_blocks(
    blocks: DataFrame,
    width: int,
    num_partitions: int,
    statistic: Statistic,
    shape: tuple[int, ...],
) -> np.ndarray:
    """Sum a statistic of the given shape over all blocks, using tree aggregation above ``FAN_IN`` partitions."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            for slot, block in zip(batch["slot"].to_pylist(), batch["block"]):
                columns = np.frombuffer(block.as_buffer()).reshape(width + 1, -1)
                total += statistic(slot, columns[1:].T, columns[0])
        yield pa.record_batch({"total": to_vectors(total.reshape(1, -1))})

    def merge_partials(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((1, math.prod(shape)))
        for batch in batches:
            total += to_matrix(batch["total"], total.size).sum(axis=0)
        yield pa.record_batch({"total": to_vectors(total)})

    partials = blocks.mapInArrow(aggregate_partition, "total array<double>")
    while num_partitions > FAN_IN:
        num_partitions = math.ceil(num_partitions / FAN_IN)
        partials = partials.repartition(num_partitions).mapInArrow(
            merge_partials, partials.schema
        )
    return sum(
        (np.reshape(row.total, shape) for row in partials.collect()), np.zeros(shape)
    )
