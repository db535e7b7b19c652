"""Tables that are bootstrapped from a dump and then updated incrementally from its change feed.

Updates are idempotent, and batches can be applied out of order or in parts. To recover an interrupted job, rerun it.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from segmentry.bounded import collect_with_limit
from segmentry.functions.tags import LANGUAGES, multi_hot
from segmentry.functions.vectors import shares, vector_sum
from segmentry.operators.posts import is_question, parse_posts
from segmentry.operators.users import COUNTERS, feature_columns, user_features
from segmentry.operators.versions import (
    VERSION,
    VERSION_SCHEMA,
    dump_versions,
    feed_versions,
)
from segmentry.sources.keyed_table import KeyedTable
from segmentry.workspace import checkpoint

DUMP_BATCH_NAME = "dump"


class CurrentUsers:
    """One row per account, with the features of its latest valid version."""

    def __init__(self, spark: SparkSession, path: str, mask: str = COUNTERS):
        self.mask = mask
        feature_ddl = ", ".join(f"{column} double" for column in feature_columns(mask))
        self.table = KeyedTable(
            spark,
            path,
            f"user_id string, {feature_ddl}, {VERSION_SCHEMA}",
            ["user_id"],
            VERSION,
        )

    def build(self, dump: DataFrame) -> None:
        """Load the dump if it has not been loaded yet."""
        self._merge(DUMP_BATCH_NAME, dump_versions(dump))

    def update(self, feed: DataFrame) -> None:
        """Upsert the pending feed batches. A late-arriving message never overwrites a newer one."""
        for batch_name, lines in _unmerged_batches(feed, self.table):
            self._merge(batch_name, lines)

    def read(self) -> DataFrame:
        """Return ``user_id``, the features and the version. ``feed_no`` is NULL for rows from the dump."""
        return self.table.read()

    def _merge(self, batch_name: str, lines: DataFrame) -> None:
        self.table.merge(
            batch_name,
            self.table.newest(user_features(lines, self.mask, on_error="drop")),
        )


class CurrentProfiles:
    """One tag profile per asker, aggregated over the latest version of every post.

    A new version can change a post's tags, owner or type. A posts table therefore tracks each post's current
    and previous contribution, and only the delta is applied to the affected profiles.
    """

    def __init__(
        self, spark: SparkSession, path: str, vocabulary: Sequence[str] = LANGUAGES
    ):
        self.vocabulary = vocabulary
        question_type = "struct<user_id: string, flags: array<double>>"
        post_ddl = f"post_id string, question {question_type}, replaced {question_type}, {VERSION_SCHEMA}"
        profile_ddl = "user_id string, n_questions bigint, counts array<double>, features array<double>, revision int"
        self.posts = KeyedTable(spark, f"{path}/posts", post_ddl, ["post_id"], VERSION)
        self.profiles = KeyedTable(
            spark, f"{path}/profiles", profile_ddl, ["user_id"], ["revision"]
        )

    def build(self, dump: DataFrame) -> None:
        """Load the dump if it has not been loaded yet. Later updates do not need the dump."""
        if DUMP_BATCH_NAME not in self.posts.batches():
            self._merge_posts(DUMP_BATCH_NAME, dump_versions(dump))
        self._catch_up()

    def update(self, feed: DataFrame) -> None:
        """Apply the pending feed batches."""
        self._catch_up()
        for batch_name, lines in _unmerged_batches(feed, self.posts):
            self._merge_posts(batch_name, lines)
            self._catch_up()

    def read(self) -> DataFrame:
        """Return ``user_id``, ``n_questions``, ``counts`` and ``features``, excluding askers with no questions left."""
        return self.profiles.read().filter(col("n_questions") > 0).drop("revision")

    def _merge_posts(self, batch_name: str, lines: DataFrame) -> None:
        """Upsert versions that are newer than the stored ones, recording the previous question in ``replaced``."""
        question = when(
            is_question(),
            struct("user_id", multi_hot("tags", self.vocabulary).alias("flags")),
        )
        parsed = parse_posts(lines, post_id="Id").filter(col("post_id") != "")
        versions = parsed.select(
            "post_id", *VERSION, question.alias("question"), lit(False).alias("stored")
        )
        if self.posts.batches():
            versions = checkpoint(versions)
            stored_versions = (
                self.posts.versions_of(versions)
                .drop("replaced")
                .withColumn("stored", lit(True))
            )
            versions = versions.unionByName(stored_versions)
        version = struct(*VERSION, "stored", "question")
        latest_posts = versions.groupBy("post_id").agg(
            F.max(version).alias("newest"),
            F.max(when(col("stored"), version))["question"].alias("replaced"),
        )
        self.posts.merge(
            batch_name,
            latest_posts.select("post_id", "replaced", "newest.*").filter("NOT stored"),
        )

    def _catch_up(self) -> None:
        """Apply batches merged into posts but not yet into profiles, including any left by an interrupted run."""
        for batch_name in self.posts.batches():
            if batch_name not in self.profiles.batches():
                self._merge_profiles(batch_name, revision=len(self.profiles.batches()))

    def _merge_profiles(self, batch_name: str, revision: int) -> None:
        """Add the batch's new questions to their askers' profiles and subtract the replaced ones."""
        signed = self.posts.read_batch(batch_name).selectExpr(
            "stack(2, 1L, question, -1L, replaced) AS (sign, side)"
        )
        deltas = signed.filter("side IS NOT NULL").selectExpr(
            "side.user_id",
            "sign AS n_questions",
            "transform(side.flags, flag -> sign * flag) AS counts",
        )
        if revision:
            current_profiles = self.profiles.newest(self.profiles.versions_of(deltas))
            deltas = deltas.unionByName(current_profiles.select(deltas.columns))
        width = len(self.vocabulary)
        totals = deltas.groupBy("user_id").agg(
            F.sum("n_questions").alias("n_questions"),
            vector_sum("counts", width).alias("counts"),
        )
        profiles = totals.withColumns(
            {"features": shares("counts", width), "revision": lit(revision)}
        )
        self.profiles.merge(batch_name, profiles)


def _unmerged_batches(
    feed: DataFrame, table: KeyedTable
) -> Iterator[tuple[str, DataFrame]]:
    """Yield the name and lines of each batch not yet merged into the table.

    The name includes a checksum of the message numbers, so a batch that has grown since its merge counts as new.
    """
    checksums = feed.groupBy("batch_no").agg(F.sum(F.hash("feed_no")))
    for batch_no, checksum in sorted(collect_with_limit(checksums, "batches")):
        if (batch_name := f"batch-{batch_no}-{abs(checksum):x}") not in table.batches():
            yield batch_name, feed_versions(feed.filter(col("batch_no") == batch_no))
