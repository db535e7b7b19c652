"""Joins and per-group selections that are robust to data skew."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import cached_property, reduce
from typing import Literal

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_position,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    max_by,
    octet_length,
    pmod,
    row_number,
    sequence,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from segmentry.bounded import nested_literal

MAX_BROADCAST_BYTES = 64 << 20
ROWS_PER_SALT = 20_000
MAX_SALTS = 4096
MAX_HOT_KEYS = 1000
# Spark only pushes a window group limit below the shuffle for limits up to this threshold.
MAX_PUSHDOWN_RANK = 1000
# Bloom filter size in 64-bit words. The false positive rate is about 10% at 25 million keys.
BLOOM_FILTER_WORDS = 1 << 21

JoinType = Literal["inner", "left"]


def fits_broadcast(df: DataFrame) -> bool:
    """Scan a DataFrame to estimate its size and return whether it is small enough to broadcast."""
    size_bytes = df.agg(F.sum(_estimate_bytes(struct("*"), df.schema))).first()[0]
    return (size_bytes or 0) <= MAX_BROADCAST_BYTES


class SkewJoin:
    """Joins ``df``, whose join key may be arbitrarily skewed, to lookup tables with few rows per key.

    A small lookup table is broadcast; otherwise hot keys are salted. The strategy is chosen for the first
    table and reused, so later tables must be of similar size, such as successive model versions during a fit.
    Both inputs may be scanned twice, so they should be cheap to compute or checkpointed.
    """

    def __init__(self, df: DataFrame, key: str, how: JoinType = "left"):
        self.rows = df
        self.key = key
        self.how = how
        self._is_small: bool | None = None

    def join(self, lookup_df: DataFrame) -> DataFrame:
        """Join to ``lookup_df`` using a broadcast join or a salted join."""
        if self._is_small is None:
            self._is_small = fits_broadcast(lookup_df)
        if self._is_small:
            return self.rows.join(broadcast(lookup_df), self.key, self.how)
        return self.salted_join(lookup_df)

    def salted_join(self, lookup_df: DataFrame) -> DataFrame:
        """Join to ``lookup_df`` with hot keys salted, skipping the broadcast size check."""
        replicated = lookup_df.withColumn(
            "_salt", explode(sequence(lit(0), self._salts - 1))
        )
        return (
            _add_salt(self.rows, self._salts)
            .join(replicated, [self.key, "_salt"], self.how)
            .drop("_salt")
        )

    @cached_property
    def _salts(self) -> Column:
        """The number of salt buckets for each row's key, or 1 if the key is not hot.

        Only the most frequent keys are considered. Any other key accounts for less than 0.1% of the rows.
        """
        key_hash = xxhash64(self.key)
        counts = self.rows.groupBy(key_hash.alias("hash")).agg(count("*").alias("n"))
        hot_keys = (
            counts.filter(col("n") > ROWS_PER_SALT)
            .orderBy(desc("n"))
            .limit(MAX_HOT_KEYS)
            .collect()
        )
        hot_hashes = [row.hash for row in hot_keys]
        n_salts = nested_literal(
            [min(MAX_SALTS, math.ceil(row.n / ROWS_PER_SALT)) for row in hot_keys],
            "array<int>",
        )
        index = (
            array_position(nested_literal(hot_hashes, "array<bigint>"), key_hash) - 1
        )
        return when(key_hash.isin(hot_hashes), n_salts[index]).otherwise(1)


def skew_join(
    df: DataFrame, lookup_df: DataFrame, key: str, how: JoinType = "left"
) -> DataFrame:
    """Join ``df`` to a single lookup table using ``SkewJoin``."""
    return SkewJoin(df, key, how).join(lookup_df)


def salted_join(
    df: DataFrame, lookup_df: DataFrame, key: str, how: JoinType = "left"
) -> DataFrame:
    """Join with hot keys salted, for lookup tables that grow with ``df`` and are not worth a broadcast size check."""
    return SkewJoin(df, key, how).salted_join(lookup_df)


def filter_by_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join ``df`` on all columns of ``keys``, avoiding a shuffle of most non-matching rows.

    If ``keys`` is too large to broadcast, rows are prefiltered with a broadcast Bloom filter of fixed size.
    """
    if fits_broadcast(keys):
        return df.join(broadcast(keys), keys.columns, "left_semi")
    key_hash = xxhash64(*keys.columns)
    word_index = pmod(key_hash, lit(BLOOM_FILTER_WORDS))
    positions = [
        shiftrightunsigned(key_hash, shift).cast("int") for shift in (40, 46, 52)
    ]
    bits = reduce(
        lambda a, b: a.bitwiseOR(b),
        [call_function("shiftleft", expr("1L"), pos) for pos in positions],
    )
    bloom = keys.groupBy(word_index.alias("_word")).agg(bit_or(bits).alias("_bits"))
    may_match = (word_index == col("_word")) & (bits.bitwiseAND(col("_bits")) == bits)
    return df.join(broadcast(bloom), may_match, "left_semi").join(
        keys.distinct(), keys.columns, "left_semi"
    )


def top_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the top ``limit`` rows per group with a 1-based ``rank``, without shuffling a whole group to one task."""

    def rank_and_limit(input_df: DataFrame, *keys: str) -> DataFrame:
        rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
        return input_df.withColumn("rank", rank).filter(col("rank") <= limit)

    if limit > MAX_PUSHDOWN_RANK:
        df = rank_and_limit(_add_salt(df, lit(MAX_SALTS)), *group_by, "_salt").drop(
            "_salt"
        )
    return rank_and_limit(df, *group_by)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], version: Column | str
) -> DataFrame:
    """Return the row with the highest ``version`` for each key, using partial aggregation before the shuffle."""
    values = struct(*[column for column in df.columns if column not in keys])
    return (
        df.groupBy(*keys)
        .agg(max_by(values, version).alias("_newest"))
        .select(*keys, "_newest.*")
    )


def deduplicate(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per key. Rows with equal ``keys`` must be exact duplicates, and all columns must be scalars.

    Spark deduplicates map-side in batch queries but not in streaming ones, so streams are deduplicated within
    each Arrow batch before the shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    return (
        df.mapInArrow(deduplicate_batches, df.schema) if df.isStreaming else df
    ).dropDuplicates(list(keys))


def _add_salt(df: DataFrame, n_salts: Column) -> DataFrame:
    """Add a ``_salt`` in ``[0, n_salts)``. It is deterministic, so a retried task partitions rows the same way.

    Including the partition ID in the hash also spreads identical rows. Map columns are not hashable and are skipped.
    """
    hashable_cols = [
        f"`{name}`" for name, data_type in df.dtypes if "map<" not in data_type
    ]
    return df.withColumn(
        "_salt", pmod(F.hash(spark_partition_id(), *hashable_cols), n_salts)
    )


def _estimate_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate a value's size in bytes in Spark's row format."""
    if isinstance(data_type, StructType):
        data_bytes = sum(
            (_estimate_bytes(value[field.name], field.dataType) for field in data_type),
            lit(0),
        )
    elif isinstance(data_type, ArrayType):
        data_bytes = aggregate(
            value,
            lit(8),
            lambda acc, x: acc + _estimate_bytes(x, data_type.elementType),
        )
    elif isinstance(data_type, StringType | BinaryType):
        data_bytes = octet_length(value)
    else:
        return lit(8)
    return coalesce(data_bytes, lit(0)) + 16
