"""Utilities for processing text in size-bounded slices within a task, using flat arrays instead of Python strings."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

from segmentry.llm.memory import SLICE_BYTES, release_memory
from segmentry.llm.ragged import (
    run_ids,
    slice_by_size,
    concat_ranges,
    reduce_runs,
    splitmix64,
)

MEMO_BYTES = 8 << 20
# Matches anything except letters, digits and combining marks. Behaves the same in Spark and Arrow.
NON_WORD_PATTERN = r"[^\p{L}\p{N}\p{M}]+"

SliceFunction = Callable[[pa.Array], pa.Array]


def sanitize_text(text: Column | str) -> Column:
    """Replace invalid UTF-8 sequences and convert nulls to empty strings."""
    return coalesce(make_valid_utf8(text), lit(""))


def map_text_slices(
    text: Column | str, func_factory: Callable[[], SliceFunction], result_type: str
) -> Column:
    """Apply a function to slices of whole, sanitized texts. ``func_factory`` creates the function once per task."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        slice_func = func_factory()
        for batch in batches:
            for row_slice in slice_by_size(byte_lengths(batch) + 1, SLICE_BYTES):
                yield slice_func(batch[row_slice].cast(pa.string()))
                release_memory()

    return arrow_udf(process_batches, result_type)(sanitize_text(text))


def byte_lengths(strings: pa.Array) -> np.ndarray:
    """Return the length of each string in bytes."""
    return pc.binary_length(strings).to_numpy().astype(np.int64)


def utf8_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the bytes in a string or binary array, and the byte length of each value."""
    strings = strings.cast(pa.large_binary())
    lengths = byte_lengths(strings)
    if not lengths.any():
        return np.zeros(0, np.uint8), lengths
    _, offsets, data = strings.buffers()
    return (
        np.frombuffer(
            data,
            np.uint8,
            lengths.sum(),
            np.frombuffer(offsets, np.int64)[strings.offset],
        ),
        lengths,
    )


def to_binary_array(data: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Build a binary array from the buffer of ``data`` and the given byte lengths. Inverse of ``utf8_bytes``."""
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)
    buffers = [
        None,
        pa.py_buffer(offsets),
        pa.py_buffer(np.ascontiguousarray(data).ravel()),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers).cast(
        pa.binary()
    )


def code_points(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated Unicode code points of all strings, and the number in each string."""
    utf32_bytes = utf8_bytes(strings)[0].tobytes().decode().encode("utf-32-le")
    return np.frombuffer(utf32_bytes, "<u4"), pc.utf8_length(strings).to_numpy().astype(
        np.int64
    )


def string_hashes(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    data, lengths = utf8_bytes(strings)
    positions = concat_ranges(np.zeros_like(lengths), lengths)
    return splitmix64(reduce_runs(np.add, splitmix64(positions << 8 | data), lengths))


def flatten_non_blank(lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened non-blank strings of all lists, and the number in each list."""
    strings = lists.flatten()
    non_blank = (byte_lengths(strings) > 0) & ~pc.utf8_is_space(strings).to_numpy(
        zero_copy_only=False
    )
    return strings.filter(non_blank), reduce_runs(
        np.add, non_blank.astype(np.int64), lists.value_lengths().to_numpy()
    )


@dataclass(frozen=True)
class EncodedWords:
    """Dictionary-encoded words. ``codes`` index into ``vocabulary``, and text i has ``counts[i]`` words."""

    vocabulary: pa.Array
    codes: np.ndarray
    counts: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array) -> EncodedWords:
        """Split texts on whitespace."""
        return cls.encode(*flatten_non_blank(pc.utf8_split_whitespace(texts)))

    @classmethod
    def encode(cls, words: pa.Array, counts: np.ndarray) -> EncodedWords:
        """Dictionary-encode a flat array of words, given the word count of each text."""
        encoded = words.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), counts)

    def plain(self) -> EncodedWords:
        """Lowercase the words and strip punctuation, dropping any that become empty."""
        stripped = pc.replace_substring_regex(
            pc.utf8_lower(self.vocabulary), NON_WORD_PATTERN, ""
        )
        encoded = stripped.dictionary_encode()
        non_empty = (byte_lengths(stripped) > 0)[self.codes]
        counts = reduce_runs(np.add, non_empty.astype(np.int64), self.counts)
        return EncodedWords(
            encoded.dictionary,
            encoded.indices.to_numpy()[self.codes[non_empty]],
            counts,
        )

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return ``size``-word shingle hashes and their count per text. A shorter, non-empty text is one shingle."""
        padded = np.zeros(len(self.codes) + (len(self.counts) + 1) * size, np.uint64)
        padded[np.arange(len(self.codes)) + run_ids(self.counts) * size] = (
            string_hashes(self.vocabulary)[self.codes]
        )
        hashes = padded[:-size].copy()
        for offset in range(1, size):
            hashes *= np.uint64(0xD1342543DE82EF95)
            hashes += padded[offset : offset - size]
        counts = np.where(self.counts > 0, np.maximum(self.counts - size + 1, 1), 0)
        starts = np.cumsum(self.counts + size) - (self.counts + size)
        return splitmix64(hashes[concat_ranges(starts, counts)]), counts


class StringCache:
    """Per-task cache of one computed number per distinct string. Cleared when its keys exceed ``MEMO_BYTES``."""

    def __init__(self, compute: Callable[[pa.Array], np.ndarray]):
        self._compute = compute
        self._strings = pa.array([], pa.string())
        self._values = compute(self._strings)

    def __call__(self, distinct_strings: pa.Array) -> np.ndarray:
        if self._strings.nbytes > MEMO_BYTES:
            self._strings, self._values = self._strings[:0], self._values[:0]
        indices = (
            pc.index_in(distinct_strings, self._strings).fill_null(-1).to_numpy().copy()
        )
        cache_misses = distinct_strings.filter(indices < 0)
        indices[indices < 0] = len(self._strings) + np.arange(len(cache_misses))
        self._strings = pa.concat_arrays([self._strings, cache_misses])
        self._values = np.concatenate([self._values, self._compute(cache_misses)])
        return self._values[indices]
