"""Base class and shared helpers for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from segmentry.sources.keyed_table import KeyedTable

# Use RocksDB: the jobs keep one state row per asker or message, far more than fits on the JVM heap.
STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamingJob(ABC):
    """A streaming job that stores its output and checkpoint in one folder.

    A job restarted on the same folder resumes from its checkpoint. Spark may then replay the last
    micro-batch, so all writes are idempotent.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def start(
        self,
        stream_df: DataFrame,
        interval: str | None = None,
        partitions: int | None = None,
    ) -> StreamingQuery:
        """Start the query with a trigger ``interval`` such as ``"5 minutes"``, or process available data and stop.

        ``partitions`` sets the number of state store partitions and defaults to the session's shuffle partitions.
        It cannot be changed after the job's first start.
        """
        writer = self._writer(stream_df).option(
            "checkpointLocation", f"{self.folder}/progress"
        )
        writer = (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        )
        settings = {
            key: self.spark.conf.get(key, None) or value
            for key, value in STATE_DEFAULTS.items()
        }
        if partitions:
            settings["spark.sql.shuffle.partitions"] = str(partitions)
        with _temporary_settings(self.spark, settings):
            return writer.start()

    def catch_up(self, stream_df: DataFrame, partitions: int | None = None) -> None:
        """Process all available data, blocking until the query terminates."""
        self.start(stream_df, partitions=partitions).awaitTermination()

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the job's stored output."""

    @abstractmethod
    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Apply the job's transformations and configure its sink."""


def upsert_into(table: KeyedTable, aggregates_df: DataFrame) -> DataStreamWriter:
    """Return a writer that upserts each micro-batch's changed rows into ``table``, with the batch ID as ``epoch``."""

    def upsert_batch(batch_df: DataFrame, epoch: int) -> None:
        if f"epoch-{epoch}" in table.batches():
            # A replayed batch is already written, but Spark only commits its state if the rows are consumed.
            batch_df.write.format("noop").mode("append").save()
        else:
            table.merge(f"epoch-{epoch}", batch_df.withColumn("epoch", lit(epoch)))

    return aggregates_df.writeStream.outputMode("update").foreachBatch(upsert_batch)


@contextmanager
def _temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings. A query copies them at startup, so they are only needed until then."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
