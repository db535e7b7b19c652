"""Version ordering for finding the latest record across a dump and its change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from segmentry.operators.skew import deduplicate

# Compared in this order, with NULL lowest. A dump line has only line_no, so any feed message is newer.
FEED_VERSION = ("exported_at", "feed_no")
VERSION = (*FEED_VERSION, "line_no")
VERSION_SCHEMA = "exported_at timestamp_ntz, feed_no bigint, line_no bigint"


def dump_versions(dump: DataFrame) -> DataFrame:
    """Add NULL ``exported_at`` and ``feed_no`` columns so that dump lines have all ``VERSION`` columns."""
    return dump.withColumns(
        {
            "exported_at": lit(None).cast("timestamp_ntz"),
            "feed_no": lit(None).cast("bigint"),
        }
    )


def feed_versions(feed: DataFrame) -> DataFrame:
    """Add a NULL ``line_no`` column so that feed messages have all ``VERSION`` columns."""
    return feed.withColumn("line_no", lit(None).cast("bigint"))


def deduplicate_messages(messages: DataFrame) -> DataFrame:
    """Deduplicate redelivered messages by ``feed_no``. Parse first, so that only narrow rows are shuffled.

    A streaming query keeps every ``feed_no`` in state: a redelivery can be arbitrarily late and may have no
    timestamp, so no watermark can safely evict it.
    """
    return deduplicate(messages, ["feed_no"])
