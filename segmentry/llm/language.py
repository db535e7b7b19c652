"""Language identification with a byte-level convolutional neural network.

Each text is lowercased and split into fixed-size windows of UTF-8 bytes. Each window is convolved with filters of
several widths and max-pooled, and a softmax layer outputs a probability per language.
A text's probabilities are the mean over all its windows, weighted by the number of letter bytes in each.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    greatest,
    length,
    lit,
    pmod,
    substring,
    xxhash64,
)

from segmentry.functions.chance import DEFAULT_SEED
from segmentry.llm.ragged import concat_ranges, reduce_runs, run_starts
from segmentry.llm.texts import map_text_slices, sanitize_text, utf8_bytes
from segmentry.llm.training import Adam
from segmentry.operators.columns import with_columns_evaluated_once
from segmentry.operators.skew import skew_join, top_per_group
from segmentry.workspace import checkpoint_to_parquet

UNDETERMINED = "und"
WINDOW_BYTES = 64
EXCERPT_CHARS = 1024
OVERSAMPLING_FACTOR = 1.25
WINDOWS_PER_BATCH = 2048
WINDOWS_PER_STEP = 128
SPACE = ord(" ")


@dataclass(frozen=True)
class ByteCNN:
    """A byte-level CNN: one bank of ``filters`` per width, shaped (width, 256, filters), followed by a dense layer."""

    filters: list[np.ndarray]
    dense: np.ndarray
    bias: np.ndarray

    @classmethod
    def untrained(
        cls,
        widths: Sequence[int],
        filters_per_width: int,
        n_classes: int,
        rng: np.random.Generator,
    ) -> ByteCNN:
        """Initialize a network with small random weights."""

        def init_weights(*shape: int) -> np.ndarray:
            return rng.normal(0, 0.1, shape).astype(np.float32)

        filters = [init_weights(width, 256, filters_per_width) for width in widths]
        return cls(
            filters,
            init_weights(len(widths) * filters_per_width, n_classes),
            np.zeros(n_classes, np.float32),
        )

    @property
    def parameters(self) -> list[np.ndarray]:
        """All trainable weights, in the same order as ``gradients``."""
        return [*self.filters, self.dense, self.bias]

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return one row of class probabilities per byte window."""
        pooled = np.zeros((len(windows), len(self.dense)), self.dense.dtype)
        for start in range(0, len(windows), WINDOWS_PER_BATCH):
            rows = slice(start, start + WINDOWS_PER_BATCH)
            bytes_by_position = np.ascontiguousarray(windows[rows].T, np.intp)
            pooled[rows] = np.hstack(
                [
                    _max_pool(filter_bank, bytes_by_position)
                    for filter_bank in self.filters
                ]
            )
        return self._softmax(pooled)

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Compute gradients of the mean cross-entropy loss. They flow only through each filter's maximum activation."""
        bytes_by_position = np.ascontiguousarray(windows.T, np.intp)
        feature_maps = [
            _convolve(filter_bank, bytes_by_position) for filter_bank in self.filters
        ]
        pooled = np.maximum(
            np.hstack([feature_map.max(axis=0) for feature_map in feature_maps]), 0
        )
        rows = np.arange(len(windows))
        logit_grads = self._softmax(pooled)
        logit_grads[rows, labels] -= 1
        logit_grads /= len(windows)
        pooled_grads = np.hsplit(
            (logit_grads @ self.dense.T) * (pooled > 0), len(self.filters)
        )
        filter_grads = []
        for filter_bank, feature_map, pooled_grad in zip(
            self.filters, feature_maps, pooled_grads
        ):
            width, _, n_filters = filter_bank.shape
            offsets = np.arange(width)[:, None, None]
            argmax_bytes = bytes_by_position[
                feature_map.argmax(axis=0) + offsets, rows[:, None]
            ]
            flat_indices = (offsets * 256 + argmax_bytes) * n_filters + np.arange(
                n_filters
            )
            filter_grads.append(
                np.bincount(
                    flat_indices.ravel(),
                    np.tile(pooled_grad.ravel(), width),
                    filter_bank.size,
                ).reshape(filter_bank.shape)
            )
        return [*filter_grads, pooled.T @ logit_grads, logit_grads.sum(axis=0)]

    def _softmax(self, pooled: np.ndarray) -> np.ndarray:
        logits = pooled @ self.dense + self.bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)


@dataclass(frozen=True)
class LanguageIdentifier:
    """A language classifier, consisting of a network and the language label of each output class."""

    languages: list[str]
    network: ByteCNN

    def identify(self, text: Column | str = "text") -> Column:
        """Return a struct with the most likely ``lang`` of the whole text and its probability, ``score``.

        Returns ``und`` with score 0 if the text is null or has no letters, or if the model has no languages.
        Ties go to the language that sorts first.
        """
        return map_text_slices(
            text, lambda: self.identify_texts, "lang string, score double"
        )

    def identify_texts(self, texts: pa.Array) -> pa.Array:
        """Identify the language of each text in an in-memory Arrow array. See ``identify``."""
        predictions = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        if self.languages:
            has_letter = pc.match_substring_regex(texts, r"\p{L}").to_numpy(
                zero_copy_only=False
            )
            windows, window_counts = byte_windows(texts.filter(has_letter))
            # Count all non-ASCII bytes as letters, so every text with a letter has a nonzero total weight.
            letter_counts = (
                (windows >= 0x80) | ((windows >= ord("a")) & (windows <= ord("z")))
            ).sum(axis=1)
            class_scores = reduce_runs(
                np.add,
                self.network.probabilities(windows) * letter_counts[:, None],
                window_counts,
            )
            predictions[has_letter] = class_scores.argmax(axis=1)
            scores[has_letter] = class_scores.max(axis=1) / class_scores.sum(axis=1)
        predicted_languages = pa.array([*self.languages, UNDETERMINED]).take(
            predictions
        )
        return pa.StructArray.from_arrays(
            [predicted_languages, pa.array(scores)], ["lang", "score"]
        )


def fit_language_identifier(
    documents: DataFrame,
    widths: Sequence[int] = (2, 3, 5),
    filters_per_width: int = 16,
    steps: int = 600,
    max_per_language: int = 1000,
    max_documents: int = 20_000,
    seed: int = DEFAULT_SEED,
) -> LanguageIdentifier:
    """Train a language identifier on the ``text`` and ``lang`` columns, skipping rows with no language or no letters.

    Samples one random excerpt of up to ``EXCERPT_CHARS`` characters per document, from at most ``max_per_language``
    documents per language and ``max_documents`` in total. The total limit trims the most common languages first.
    """
    texts = documents.select("lang", sanitize_text("text").alias("text")).filter(
        col("lang").isNotNull()
    )
    sample_hash = xxhash64(lit(seed), "text")
    start = (
        pmod(sample_hash, greatest(length("text") - EXCERPT_CHARS + 1, lit(1))).cast(
            "int"
        )
        + 1
    )
    excerpts = with_columns_evaluated_once(
        texts, {"draw": sample_hash, "excerpt": substring("text", start, EXCERPT_CHARS)}
    )
    excerpts = excerpts.drop("text").filter(col("excerpt").rlike(r"\p{L}"))
    ranked = top_per_group(
        _presample_by_language(excerpts, max_per_language),
        ["lang"],
        ["draw"],
        max_per_language,
    )
    sample = ranked.orderBy("rank", "lang").limit(max_documents).toArrow()
    sample = sample.group_by(["lang", "excerpt"], use_threads=False).aggregate([])

    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    rng = np.random.default_rng(seed)
    network = ByteCNN.untrained(widths, filters_per_width, len(languages), rng)
    if len(languages) > 1:
        windows, window_counts = byte_windows(sample["excerpt"].combine_chunks())
        _train(network, windows, np.repeat(labels, window_counts), steps, rng)
    return LanguageIdentifier(languages.tolist(), network)


def byte_windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the lowercased texts as space-padded windows of ``WINDOW_BYTES``, and the window count per text."""
    data, lengths = utf8_bytes(pc.utf8_lower(texts))
    # Prepend a space so the first word has a leading boundary like every other word.
    window_counts = lengths // WINDOW_BYTES + 1
    padded = np.full(window_counts.sum() * WINDOW_BYTES, SPACE, np.uint8)
    padded[concat_ranges(run_starts(window_counts) * WINDOW_BYTES + 1, lengths)] = (
        np.maximum(data, SPACE)
    )
    return padded.reshape(-1, WINDOW_BYTES), window_counts


def _presample_by_language(excerpts: DataFrame, sample_size: int) -> DataFrame:
    """Sample slightly more than ``sample_size`` distinct rows per language, so no task has to rank a whole language."""
    language_counts = checkpoint_to_parquet(
        excerpts.groupBy("lang").agg(approx_count_distinct("draw").alias("n"))
    )
    approx_rank = (col("draw") / 2.0**64 + 0.5) * col("n")
    return (
        skew_join(excerpts, language_counts, "lang", "inner")
        .filter(approx_rank <= OVERSAMPLING_FACTOR * sample_size)
        .drop("n")
        .distinct()
    )


def _train(
    network: ByteCNN,
    windows: np.ndarray,
    labels: np.ndarray,
    steps: int,
    rng: np.random.Generator,
) -> None:
    """Train the network in place, randomly truncating most windows so that it learns to classify short texts."""
    optimizer = Adam(network.parameters, 0.02, steps)
    for _ in range(steps):
        batch_indices = rng.integers(len(windows), size=WINDOWS_PER_STEP)
        keep_mask = np.arange(WINDOW_BYTES) < rng.integers(
            6, WINDOW_BYTES * 5 // 4, size=(WINDOWS_PER_STEP, 1)
        )
        optimizer.step(
            network.gradients(
                np.where(keep_mask, windows[batch_indices], SPACE),
                labels[batch_indices],
            )
        )


def _convolve(filter_bank: np.ndarray, bytes_by_position: np.ndarray) -> np.ndarray:
    """Compute a feature map shaped (position, window, filter). On one-hot bytes, convolution is a sum of lookups."""
    n_positions = len(bytes_by_position) - len(filter_bank) + 1
    feature_map = filter_bank[0].take(bytes_by_position[:n_positions], axis=0)
    for offset in range(1, len(filter_bank)):
        feature_map += filter_bank[offset].take(
            bytes_by_position[offset : offset + n_positions], axis=0
        )
    return feature_map


def _max_pool(filter_bank: np.ndarray, bytes_by_position: np.ndarray) -> np.ndarray:
    """Apply ``_convolve``, ReLU and max pooling, one position at a time to keep the data in the CPU cache."""
    pooled = np.zeros(
        (bytes_by_position.shape[1], filter_bank.shape[2]), filter_bank.dtype
    )
    for position in range(len(bytes_by_position) - len(filter_bank) + 1):
        np.maximum(
            pooled,
            _convolve(
                filter_bank, bytes_by_position[position : position + len(filter_bank)]
            )[0],
            out=pooled,
        )
    return pooled
