"""Build a training mix from raw documents, removing toxic, low-quality, near-duplicate and contaminated ones.

Each stage takes a session, the output of the previous stage, and the corpus directory that holds its training or
reference data. The four filter stages preserve all columns. Null or blank text passes the toxicity filter and is
dropped by the quality filter. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from segmentry.llm.corpus import Corpus
from segmentry.llm.decontamination import drop_contaminated
from segmentry.llm.mixing import SourceMixture, round_robin_weights
from segmentry.llm.near_duplicates import drop_near_duplicates
from segmentry.llm.quality import QUALITY_THRESHOLD
from segmentry.llm.toxicity import TOXICITY_THRESHOLD
from segmentry.workspace import checkpoint_to_parquet


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that score at or above the toxicity threshold. Each row is scored on its text only."""
    return docs.filter(
        Corpus(spark, sf_dir).toxicity_model().score() < TOXICITY_THRESHOLD
    )


def remove_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that score below the quality threshold. Each row is scored on its text only."""
    return docs.filter(
        Corpus(spark, sf_dir).quality_model().score() >= QUALITY_THRESHOLD
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each group of near-duplicates. Rows with a null id or text are kept."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the corpus's benchmark. Each row is checked on its text only."""
    return drop_contaminated(docs, Corpus(spark, sf_dir).table("benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mix sources with round-robin weights of 1, 2, 3. Each row appears up to three times, numbered by ``epoch``."""
    return SourceMixture(docs, round_robin_weights(docs)).documents()


STAGES = [
    ("toxicity", remove_toxic),
    ("quality", remove_low_quality),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus's documents, checkpointing each result to Parquet in the shared directory."""
    docs = Corpus(spark, sf_dir).table("documents")
    for _, stage in STAGES:
        docs = checkpoint_to_parquet(stage(spark, docs, sf_dir))
    return docs
