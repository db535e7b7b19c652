"""Streaming jobs for posts."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_intersect, col, count, explode, lit, to_date
from pyspark.sql.streaming import DataStreamWriter

from segmentry.clustering.labelling import assign_clusters
from segmentry.functions.tags import LANGUAGES
from segmentry.operators.posts import question_table, questions
from segmentry.operators.profiles import tag_profiles
from segmentry.operators.skew import deduplicate
from segmentry.operators.versions import deduplicate_messages
from segmentry.sources.keyed_table import KeyedTable
from segmentry.streaming.job import StreamingJob, upsert_into


class QuestionLog(StreamingJob):
    """Appends each question message from a posts feed to a table exactly once, however late it arrives."""

    def __init__(
        self, spark: SparkSession, folder: str, vocabulary: Sequence[str] = LANGUAGES
    ):
        super().__init__(spark, folder)
        self.vocabulary = vocabulary

    def read(self) -> DataFrame:
        """Return ``feed_no``, ``batch_no``, ``post_id``, ``user_id`` and a 0/1 column per vocabulary tag."""
        tag_fields = ", ".join(f"`{tag}` double" for tag in self.vocabulary)
        schema = f"feed_no bigint, batch_no int, post_id string, user_id string, {tag_fields}"
        return self.spark.read.schema(schema).parquet(f"{self.folder}/questions")

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        questions_df = deduplicate_messages(
            question_table(stream_df.drop("exported_at"), self.vocabulary)
        )
        return questions_df.writeStream.format("parquet").option(
            "path", f"{self.folder}/questions"
        )


class LiveProfiles(StreamingJob):
    """Updates each asker's profile and segment as posts dump files arrive. State is never evicted."""

    SCHEMA = "user_id string, n_questions bigint, features array<double>, cluster int, epoch bigint"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        centroids: np.ndarray,
        vocabulary: Sequence[str] = LANGUAGES,
    ):
        super().__init__(spark, folder)
        self.centroids = centroids
        self.vocabulary = vocabulary
        self.table = KeyedTable(
            spark, f"{folder}/profiles", self.SCHEMA, ["user_id"], ["epoch"]
        )

    def read(self) -> DataFrame:
        """Return ``user_id``, ``n_questions``, the tag profile as ``features`` and its ``cluster``."""
        return self.table.read().drop("epoch")

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return upsert_into(
            self.table,
            assign_clusters(
                tag_profiles(questions(stream_df), self.vocabulary), self.centroids
            ),
        )


class DailyActivity(StreamingJob):
    """Counts question messages and distinct askers by language and export date.

    There is no watermark, so a message updates the counts for its export date however late it arrives.
    """

    SCHEMA = (
        "day date, language string, n_messages bigint, n_askers bigint, epoch bigint"
    )

    def __init__(
        self, spark: SparkSession, folder: str, vocabulary: Sequence[str] = LANGUAGES
    ):
        super().__init__(spark, folder)
        self.vocabulary = vocabulary
        self.table = KeyedTable(
            spark, f"{folder}/days", self.SCHEMA, ["day", "language"], ["epoch"]
        )

    def read(self) -> DataFrame:
        """Return ``n_messages`` and ``n_askers`` per ``day`` and ``language``."""
        return self.table.read().drop("epoch")

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        question_tags_df = questions(
            stream_df.filter(col("exported_at").isNotNull())
        ).select(
            to_date("exported_at").alias("day"),
            explode(array_intersect("tags", lit(list(self.vocabulary)))).alias(
                "language"
            ),
            "feed_no",
            "user_id",
        )
        # Structured Streaming does not support exact distinct counts, so split each row into a message row and
        # an asker row, then deduplicate before counting.
        stacked_df = question_tags_df.selectExpr(
            "day",
            "language",
            "stack(2, feed_no, NULL, NULL, user_id) AS (message, asker)",
        )
        daily_counts_df = (
            deduplicate(stacked_df, stacked_df.columns)
            .groupBy("day", "language")
            .agg(count("message").alias("n_messages"), count("asker").alias("n_askers"))
        )
        return upsert_into(self.table, daily_counts_df)
