"""Batch scoring of new user records with a saved model."""

from __future__ import annotations

from pyspark.sql import DataFrame

from segmentry.functions.vectors import numbered_column_names, unpack_vector
from segmentry.jobs.loading import store
from segmentry.operators.versions import deduplicate_messages
from segmentry.sources.models import ActivityModel


def score_feed(feed: DataFrame, model_path: str, output_path: str) -> DataFrame:
    """Write the segment of every valid feed message. Messages are scored independently, without refitting."""
    model = ActivityModel.load(feed.sparkSession, model_path)
    features = unpack_vector(
        "features", numbered_column_names("f", len(model.space.columns))
    )
    scored = model.score(feed).select(
        "feed_no", "user_id", *features, "cluster", "distance", "out_of_range"
    )
    return store(deduplicate_messages(scored), output_path)
