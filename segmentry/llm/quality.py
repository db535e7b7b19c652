"""Score document quality with a conditional random field (CRF) that labels each line as good or bad.

Features are structural rather than lexical, so one model works for all languages. The CRF uses the features of each
line and of the previous and next lines. A document's score is the length-weighted mean probability that its lines are
good.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from segmentry.llm.crf import LinearChainCRF, fit_crf
from segmentry.llm.memory import SLICE_BYTES, release_memory
from segmentry.llm.ragged import (
    find_equal_runs,
    run_ids,
    slice_by_size,
    reduce_runs,
    run_starts,
)
from segmentry.llm.texts import (
    EncodedWords,
    byte_lengths,
    code_points,
    flatten_non_blank,
    map_text_slices,
)
from segmentry.llm.training import SampleBound, sample_labelled_texts

QUALITY_THRESHOLD = 0.3
# Punctuation expected in prose. Any other non-alphanumeric character counts as a symbol.
PROSE_PUNCTUATION = ".,;:?'\"()-’“”„«»¿。、，"
LOWER, UPPER, DIGIT, MARK, SYMBOL = range(5)
SHORT_WORD_LENGTH = 3


@dataclass(frozen=True)
class LineFeatures:
    """The non-blank lines of a batch of texts, with one ``features`` row each. Text i has ``counts[i]`` lines."""

    strings: pa.Array
    counts: np.ndarray
    features: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> LineFeatures:
        """Split texts on newlines and extract features, padding each text's context with its first and last lines."""
        lines, counts = flatten_non_blank(pc.split_pattern(texts, "\n"))
        base = _extract_line_features(lines, run_ids(counts))
        idx = np.arange(len(lines))
        prev_idx = np.maximum(idx - 1, np.repeat(run_starts(counts), counts))
        next_idx = np.minimum(idx + 1, np.repeat(np.cumsum(counts) - 1, counts))
        return cls(
            lines,
            counts,
            np.column_stack(
                [base, base[prev_idx], base[next_idx], prev_idx == idx, next_idx == idx]
            ),
        )


@dataclass(frozen=True)
class QualityModel:
    """A CRF over line features standardised with mean ``centre`` and scale ``spread``."""

    field: LinearChainCRF
    centre: np.ndarray
    spread: np.ndarray

    def score(self, text: Column | str = "text") -> Column:
        """Return a document quality score from 0 to 1. Null, empty and blank texts score 0."""
        return map_text_slices(text, lambda: self.score_texts, "double")

    def label_lines(self, text: Column | str = "text") -> Column:
        """Return each non-blank ``line``, in order, with the probability that it is ``good``."""
        return map_text_slices(
            text, lambda: self._label_lines, "array<struct<line string, good double>>"
        )

    def score_texts(self, texts: pa.Array) -> pa.Array:
        """Compute ``score`` for an in-memory Arrow array of texts."""
        lines = LineFeatures.of(texts)
        lengths = pc.utf8_length(lines.strings).to_numpy().astype(float)
        weighted_sums = reduce_runs(
            np.add, self._marginals(lines) * lengths, lines.counts
        )
        return pa.array(
            weighted_sums / reduce_runs(np.add, lengths, lines.counts, empty=1)
        )

    def _label_lines(self, texts: pa.Array) -> pa.Array:
        lines = LineFeatures.of(texts)
        labelled = pa.StructArray.from_arrays(
            [lines.strings, pa.array(self._marginals(lines))], ["line", "good"]
        )
        return pa.ListArray.from_arrays(np.append(0, np.cumsum(lines.counts)), labelled)

    def _marginals(self, lines: LineFeatures) -> np.ndarray:
        return self.field.marginals(
            _standardise_with_bias(lines.features, self.centre, self.spread),
            lines.counts,
        )


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    sample_bound: SampleBound = SampleBound(),
    steps: int = 400,
    penalty: float = 1e-4,
) -> QualityModel:
    """Train a quality model on a sample of labelled documents, limited by ``sample_bound``.

    ``labels`` maps ``doc_id`` to 1 (good) or 0 (bad), and lines inherit their document's label. Documents are
    concatenated in random order so that the CRF also sees label transitions. With no labelled data, every non-blank
    text scores 0.5.
    """
    texts, is_good = sample_labelled_texts(documents, labels, label_col, sample_bound)
    batches = [
        LineFeatures.of(texts[rows])
        for rows in slice_by_size(byte_lengths(texts), SLICE_BYTES) or [slice(0)]
    ]
    release_memory()
    features = np.vstack([batch.features for batch in batches])
    line_labels = np.repeat(
        is_good.astype(int), np.concatenate([batch.counts for batch in batches])
    )
    mean = np.zeros(features.shape[1])
    scale = np.ones(features.shape[1])
    if len(features):
        mean = features.mean(axis=0)
        scale = features.std(axis=0) + 0.01
    crf = fit_crf(
        _standardise_with_bias(features, mean, scale),
        line_labels,
        steps,
        penalty,
        sample_bound.seed,
    )
    return QualityModel(crf, mean, scale)


def _standardise_with_bias(
    features: np.ndarray, mean: np.ndarray, scale: np.ndarray
) -> np.ndarray:
    """Standardise the features and append a column of ones for the bias term."""
    return np.column_stack(
        [(features - mean) / scale, np.ones(len(features), features.dtype)]
    )


def _extract_line_features(lines: pa.Array, text_ids: np.ndarray) -> np.ndarray:
    """Compute each line's base features, excluding those of its neighbours."""
    words = EncodedWords.split(lines)
    characters, sizes = code_points(words.vocabulary)
    classes = _classify_characters(characters)
    line_ids = run_ids(words.counts)

    def line_sum(vocab_values: np.ndarray) -> np.ndarray:
        return reduce_runs(
            np.add, vocab_values.astype(np.int64)[words.codes], words.counts
        )

    class_counts = [
        reduce_runs(np.add, (classes == cls).astype(np.int64), sizes)
        for cls in range(SYMBOL + 1)
    ]
    line_chars = line_sum(sizes)
    word_keys = line_ids << 32 | words.codes
    line_keys = text_ids << 32 | lines.dictionary_encode().indices.to_numpy()
    is_repeated_line = np.ones(len(lines), bool)
    is_repeated_line[np.unique(line_keys, return_index=True)[1]] = False

    def runs_per_word(keys: np.ndarray) -> np.ndarray:
        return (
            np.bincount(line_ids[find_equal_runs(keys)[0]], minlength=len(lines))
            / words.counts
        )

    features = {
        "length": np.log(line_chars),
        "word length": np.log(line_chars / words.counts),
        "capitals": line_sum(class_counts[UPPER]) / line_chars,
        "digits": line_sum(class_counts[DIGIT]) / line_chars,
        "punctuation": line_sum(class_counts[MARK]) / line_chars,
        "symbols": line_sum(class_counts[SYMBOL]) / line_chars,
        "words with a symbol": line_sum(class_counts[SYMBOL] > 0) / words.counts,
        "words without a letter": line_sum(
            class_counts[LOWER] + class_counts[UPPER] == 0
        )
        / words.counts,
        "short plain words": line_sum(
            (sizes <= SHORT_WORD_LENGTH) & (class_counts[LOWER] == sizes)
        )
        / words.counts,
        "words like the one before": 1 - runs_per_word(word_keys),
        "words seen earlier in the line": 1 - runs_per_word(np.sort(word_keys)),
        "starts with a capital": (classes[run_starts(sizes)] == UPPER)[
            words.codes[run_starts(words.counts)]
        ],
        "ends with punctuation": (classes[np.cumsum(sizes) - 1] == MARK)[
            words.codes[np.cumsum(words.counts) - 1]
        ],
        "seen earlier in the text": is_repeated_line,
    }
    return np.column_stack(list(features.values())).astype(np.float32)


def _classify_characters(characters: np.ndarray) -> np.ndarray:
    """Return the character class of each code point, classifying each distinct value only once."""

    def classify(character: str) -> int:
        if character.isalpha():
            return UPPER if character.isupper() else LOWER
        return (
            DIGIT
            if character.isdigit()
            else MARK if character in PROSE_PUNCTUATION else SYMBOL
        )

    lookup = np.bincount(characters)
    present = np.flatnonzero(lookup)
    lookup[present] = [classify(chr(code_point)) for code_point in present]
    return lookup[characters]
