"""Streaming jobs for user change records, using the features and scaling of an ``ActivityModel``."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, avg, col, count, inline, lit, struct, when
from pyspark.sql.streaming import DataStreamWriter

from segmentry.bounded import collect_distinct_values, create_small_df
from segmentry.clustering.kmeans import compute_point_totals
from segmentry.operators.versions import FEED_VERSION, deduplicate_messages
from segmentry.sources.journal import Journal
from segmentry.sources.keyed_table import KeyedTable
from segmentry.sources.models import ActivityModel
from segmentry.streaming.job import StreamingJob, upsert_into
from segmentry.workspace import cached


class LiveSegments(StreamingJob):
    """Maintains each user's current segment. Late or duplicate messages never overwrite newer ones.

    The target table tracks the latest version of each record, so the query is stateless.
    """

    SCHEMA = "user_id string, exported_at timestamp_ntz, feed_no bigint, cluster int, distance double"

    def __init__(self, spark: SparkSession, folder: str, model: ActivityModel):
        super().__init__(spark, folder)
        self.model = model
        self.table = KeyedTable(
            spark, f"{folder}/segments", self.SCHEMA, ["user_id"], FEED_VERSION
        )

    def read(self) -> DataFrame:
        """Return the latest message's ``exported_at``, ``feed_no``, ``cluster`` and ``distance`` per ``user_id``."""
        return self.table.read()

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        def upsert_batch(batch_df: DataFrame, epoch: int) -> None:
            self.table.merge(f"epoch-{epoch}", self.table.newest(batch_df))

        segments_df = self.model.score(stream_df).select(
            "user_id", *FEED_VERSION, "cluster", "distance"
        )
        return segments_df.writeStream.foreachBatch(upsert_batch)


class DriftMonitor(StreamingJob):
    """Reports each batch's cluster shares and mean distances alongside ``expected_shares`` to signal when to refit."""

    SCHEMA = "batch_no int, cluster int, n bigint, share double, mean_distance double, dump_share double, epoch bigint"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        model: ActivityModel,
        expected_shares: Sequence[float],
    ):
        super().__init__(spark, folder)
        self.model = model
        self.expected_shares = expected_shares
        self.table = KeyedTable(
            spark, f"{folder}/report", self.SCHEMA, ["batch_no", "cluster"], ["epoch"]
        )

    def read(self) -> DataFrame:
        """Return one row per ``cluster``, including empty ones, for each ``batch_no`` with a valid message."""
        return self.table.read().drop("epoch")

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        def summarize_cluster(cluster: int, expected_share: float) -> Column:
            distance = when(col("cluster") == cluster, col("distance"))
            return struct(
                lit(cluster).alias("cluster"),
                count(distance).alias("n"),
                (count(distance) / count("*")).alias("share"),
                avg(distance).alias("mean_distance"),
                lit(expected_share).alias("dump_share"),
            )

        scored_df = deduplicate_messages(
            self.model.score(stream_df).select(
                "feed_no", "batch_no", "cluster", "distance"
            )
        )
        summaries = array(
            *[
                summarize_cluster(cluster, share)
                for cluster, share in enumerate(self.expected_shares)
            ]
        )
        batch_stats_df = scored_df.groupBy("batch_no").agg(summaries.alias("clusters"))
        return upsert_into(
            self.table, batch_stats_df.select("batch_no", inline("clusters"))
        )


class FollowingCentroids(StreamingJob):
    """Streaming k-means with one update per batch. Each centroid is the running mean of all points assigned to it.

    The model is saved after each update, and each message is counted exactly once. Batches are expected to arrive
    complete and in ``batch_no`` order; late messages are applied as a separate update.
    """

    SCHEMA = "cluster int, centroid array<double>, n bigint"

    def __init__(self, spark: SparkSession, folder: str, model: ActivityModel):
        super().__init__(spark, folder)
        self.model = model
        self.received = np.zeros(len(model.centroids), dtype=np.int64)
        self._journal = Journal(spark, f"{folder}/models")
        if self._journal.entries:
            _, centroids, counts = zip(
                *sorted(self._journal.read_latest(self.SCHEMA).collect())
            )
            self.model = replace(model, centroids=np.array(centroids))
            self.received = np.array(counts)

    def read(self) -> DataFrame:
        """Return each ``cluster`` with its ``centroid`` and cumulative message count ``n``."""
        return self._frame(self.model.centroids, self.received)

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        def process_micro_batch(points_df: DataFrame, epoch: int) -> None:
            with cached(points_df):
                for batch_no in collect_distinct_values(points_df, "batch_no"):
                    if (
                        update_id := f"epoch-{epoch}-batch-{batch_no}"
                    ) not in self._journal.entries:
                        self._update(
                            update_id, points_df.filter(col("batch_no") == batch_no)
                        )

        space = self.model.space
        users_df = deduplicate_messages(
            self.model.points(stream_df).select("feed_no", "batch_no", *space.columns)
        )
        return users_df.select(
            "batch_no", space.vector().alias("features")
        ).writeStream.foreachBatch(process_micro_batch)

    def _update(self, update_id: str, points_df: DataFrame) -> None:
        previous_centroids = self.model.centroids
        totals = compute_point_totals(points_df, previous_centroids)
        counts = self.received + totals.sizes
        means = (
            previous_centroids * self.received[:, None] + totals.sums
        ) / np.maximum(counts, 1)[:, None]
        centroids = np.where(totals.weights[:, None] > 0, means, previous_centroids)
        self._journal.write(update_id, self._frame(centroids, counts))
        self.model, self.received = replace(self.model, centroids=centroids), counts

    def _frame(self, centroids: np.ndarray, counts: np.ndarray) -> DataFrame:
        return create_small_df(
            self.spark,
            zip(range(len(centroids)), centroids.tolist(), counts.tolist()),
            self.SCHEMA,
        )
