"""Readers for line-delimited text dumps and their incremental Parquet change feeds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    left,
    length,
    lit,
    monotonically_increasing_id,
    raise_error,
    regexp_replace,
    when,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamReader

from segmentry.operators.skew import MAX_BROADCAST_BYTES
from segmentry.sources.tables import FEED_SCHEMA

BYTES_PER_SPLIT_ROW = 48
NUMBER_DIGITS = 20


def read_dump(spark: SparkSession, path: str, numbered: bool = False) -> DataFrame:
    """Read a text file, or a directory of text files, into a ``raw_line`` column. Files may be compressed.

    ``numbered`` adds a 1-based ``line_no`` that runs across all files in natural sort order of their names.
    This requires a second scan to count the lines in each split, but avoids sorting the lines.
    """
    text_df = spark.read.text(path, lineSep="\n")
    return _add_line_numbers(text_df) if numbered else text_df.select(_raw_line())


def stream_dump(
    spark: SparkSession, folder: str, files_per_trigger: int | None = None
) -> DataFrame:
    """Stream lines from text files arriving in ``folder`` as a ``raw_line`` column."""
    return (
        _stream_reader(spark, files_per_trigger)
        .text(folder, lineSep="\n")
        .select(_raw_line())
    )


def stream_feed(
    spark: SparkSession, folder: str, files_per_trigger: int | None = None
) -> DataFrame:
    """Stream change feed messages from Parquet files arriving in ``folder``."""
    return _stream_reader(spark, files_per_trigger).schema(FEED_SCHEMA).parquet(folder)


def _stream_reader(
    spark: SparkSession, files_per_trigger: int | None
) -> DataStreamReader:
    return (
        spark.readStream.option("maxFilesPerTrigger", files_per_trigger)
        if files_per_trigger
        else spark.readStream
    )


def _raw_line() -> Column:
    """Strip the trailing carriage return of a CRLF line ending, preserving any within the line."""
    value = col("value")
    return (
        when(value.endswith("\r"), left(value, length(value) - 1))
        .otherwise(value)
        .alias("raw_line")
    )


def _zero_pad_numbers(column_name: str) -> Column:
    """Zero-pad digit sequences so that ``part-99999`` sorts before ``part-100000``."""
    padded = regexp_replace(column_name, "[0-9]+", "0" * NUMBER_DIGITS + "$0")
    return regexp_replace(padded, f"0*([0-9]{{{NUMBER_DIGITS},}})", "$1")


def _add_line_numbers(text_df: DataFrame) -> DataFrame:
    split_columns = ["_metadata.file_path", "_metadata.file_block_start"]
    lines = text_df.select(
        _raw_line(),
        *split_columns,
        xxhash64(*split_columns).alias("split"),
        monotonically_increasing_id().alias("row_id"),
    )
    # This unpartitioned window runs in a single task, but only processes one row per split.
    split_window = Window.orderBy(
        _zero_pad_numbers("file_path"), "file_path", "file_block_start"
    )
    preceding_window = split_window.rowsBetween(Window.unboundedPreceding, -1)
    splits = (
        lines.groupBy("split", "file_path", "file_block_start")
        .agg(F.min("row_id").alias("first_id"), count("*").alias("n"))
        .select(
            "split",
            "first_id",
            "n",
            coalesce(F.sum("n").over(preceding_window), lit(0)).alias("before"),
        )
    )
    max_splits = text_df.rdd.getNumPartitions() + len(text_df.inputFiles())
    if max_splits * BYTES_PER_SPLIT_ROW <= MAX_BROADCAST_BYTES:
        splits = broadcast(splits)
    split_line_no = col("row_id") - col("first_id") + 1
    line_no = when(
        split_line_no.between(1, col("n")), col("before") + split_line_no
    ).otherwise(raise_error("the dump was not split the same way in both scans"))
    return lines.join(splits, "split", "left").select(
        line_no.alias("line_no"), "raw_line"
    )
