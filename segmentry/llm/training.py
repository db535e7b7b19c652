"""Shared classifier training utilities: fold assignment, bounded sampling of labelled texts, and an optimizer."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    crc32,
    lit,
    octet_length,
    xxhash64,
)

from segmentry.bounded import create_small_df
from segmentry.functions.chance import DEFAULT_SEED
from segmentry.llm.texts import sanitize_text


def in_fold(fold: int, n_folds: int, id_col: str = "doc_id") -> Column:
    """Check whether the CRC-32 of the id as a string, modulo ``n_folds``, equals ``fold``. False for null ids."""
    return (crc32(col(id_col).cast("string").cast("binary")) % n_folds).eqNullSafe(fold)


@dataclass(frozen=True)
class SampleBound:
    """Per-class limits on a training sample: the maximum number of ``texts`` and their maximum ``total_bytes``."""

    texts: int = 4000
    total_bytes: int = 8 << 20
    seed: int = DEFAULT_SEED


def sample_labelled_texts(
    documents: DataFrame, labels: DataFrame, label_col: str, bound: SampleBound
) -> tuple[pa.Array, np.ndarray]:
    """Randomly sample documents labelled 0 or 1 in ``labels``. Return their full texts and boolean labels.

    Duplicate texts are deduplicated and given their majority label. Empty texts are excluded. To avoid shuffling the
    full text column, sampling uses ids and hashes, then rereads the texts for the sampled ids.
    """
    labels_df = labels.select(
        "doc_id", col(label_col).cast("int").alias("label")
    ).where(col("label").isin(0, 1))
    texts_df = documents.select("doc_id", sanitize_text("text").alias("text"))
    texts_df = texts_df.withColumn("draw", xxhash64(lit(bound.seed), "text"))
    deduped_df = (
        texts_df.select("doc_id", "draw", octet_length("text").alias("size"))
        .join(labels_df, "doc_id")
        .groupBy("draw")
        .agg(
            F.min("doc_id").alias("doc_id"),
            F.max("size").alias("size"),
            (avg("label") >= 0.5).alias("label"),
        )
        .where(col("size").between(1, bound.total_bytes))
    )
    negative_df, positive_df = (
        deduped_df.where(col("label") == label).orderBy("draw").limit(bound.texts)
        for label in (False, True)
    )
    sampled_pdf = (
        negative_df.union(positive_df).toArrow().to_pandas().sort_values("draw")
    )
    sampled_pdf = sampled_pdf[
        sampled_pdf.groupby("label")["size"].cumsum() <= bound.total_bytes
    ]
    rows = zip(sampled_pdf["doc_id"], sampled_pdf["draw"], sampled_pdf["label"])
    sample_keys_df = create_small_df(
        documents.sparkSession, rows, "doc_id bigint, draw bigint, label boolean"
    )
    sample = (
        texts_df.join(broadcast(sample_keys_df), ["doc_id", "draw"])
        .distinct()
        .toArrow()
        .sort_by("draw")
    )
    return sample["text"].combine_chunks().cast(pa.string()), sample[
        "label"
    ].to_numpy().astype(bool)


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


class Adam:
    """In-place Adam optimizer (Kingma and Ba, 2015). The learning rate decays linearly to zero over ``steps``."""

    def __init__(
        self, parameters: Sequence[np.ndarray], learning_rate: float, steps: int
    ):
        self._state = [
            (param, np.zeros_like(param), np.zeros_like(param)) for param in parameters
        ]
        self._rate = learning_rate
        self._steps = steps
        self._taken = 0

    def step(self, gradients: Sequence[np.ndarray]) -> None:
        """Apply one update to each parameter using its gradient."""
        step_size = self._rate * (1 - self._taken / self._steps)
        self._taken += 1
        step_size *= (1 - 0.99**self._taken) ** 0.5 / (1 - 0.9**self._taken)
        for (param, first_moment, second_moment), gradient in zip(
            self._state, gradients, strict=True
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient * gradient - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
