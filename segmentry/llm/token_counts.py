"""Vectorized token counting for byte-level BPE tokenizers.

The distinct pre-tokens in a slice of texts are stored in one ragged array. Each iteration merges the lowest-ranked
pair in every pre-token. Once a pre-token has no mergeable pairs, its symbol count is its token count. The
``tokenizers`` library only supplies the file's normalizer and pre-tokenizer, so that characters are classified with
the same Unicode tables as in the original tokenizer.
"""

from __future__ import annotations

import json
import re
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column
from tokenizers import Tokenizer
from tokenizers.normalizers import Normalizer
from tokenizers.pre_tokenizers import ByteLevel, PreTokenizer

from segmentry.llm.ragged import find_equal_runs, concat_ranges, reduce_runs, run_starts
from segmentry.llm.texts import (
    StringCache,
    EncodedWords,
    code_points,
    to_binary_array,
    map_text_slices,
    utf8_bytes,
)

NO_RANK = np.iinfo(np.int32).max
# Tokenizer settings for which plain BPE merging would give incorrect counts.
UNSUPPORTED_MODEL_SETTINGS = (
    "dropout",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
UNSUPPORTED_TOKEN_SETTINGS = ("single_word", "lstrip", "rstrip", "normalized")


@dataclass(frozen=True)
class MergeTable:
    """BPE merge rules: symbol ``pairs`` in rank order, packed as ``left << 32 | right``, and their ``results``."""

    pairs: pd.Index
    results: np.ndarray

    def surviving(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the number of symbols left in each non-empty sequence after applying all merges."""
        counts = np.zeros_like(lengths)
        active_indices = np.arange(len(lengths))
        symbols = symbols.astype(np.int64)
        ranks = self._ranks(symbols, np.arange(len(symbols)))
        while len(active_indices):
            ends = np.cumsum(lengths)
            ranks[ends - 1] = NO_RANK
            min_ranks = np.minimum.reduceat(ranks, ends - lengths)
            can_merge = min_ranks < NO_RANK
            counts[active_indices] = lengths

            positions = _drop_overlapping_pairs(
                np.flatnonzero(
                    ranks == np.repeat(np.where(can_merge, min_ranks, -1), lengths)
                )
            )
            symbols[positions] = self.results[ranks[positions]]
            keep_mask = np.repeat(can_merge, lengths)
            keep_mask[positions + 1] = False
            # Only the two pairs that include a merged symbol need their ranks recomputed.
            ranks[positions] = -1
            symbols = symbols[keep_mask]
            ranks = ranks[keep_mask]
            merged_positions = np.flatnonzero(ranks < 0)
            stale_positions = np.concatenate([merged_positions - 1, merged_positions])
            ranks[stale_positions] = self._ranks(symbols, stale_positions)

            lengths = (lengths - np.diff(np.searchsorted(positions, ends), prepend=0))[
                can_merge
            ]
            active_indices = active_indices[can_merge]
        return counts

    def _ranks(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        ranks = self.pairs.get_indexer(
            symbols[positions] << 32 | symbols.take(positions + 1, mode="clip")
        )
        return np.where(ranks < 0, NO_RANK, ranks).astype(np.int32)


@dataclass(frozen=True)
class TokenCounter:
    """Counts BPE tokens. Serialized with each task, so executors do not need access to the tokenizer file.

    ``alphabet[c]`` holds the symbol ids for code point c in non-final and final position within a pre-token.
    """

    normalizer: Normalizer | None
    pre_tokenizer: PreTokenizer
    added_tokens: re.Pattern | None
    alphabet: np.ndarray
    merges: MergeTable

    @classmethod
    def from_file(cls, path: str | Path) -> TokenCounter:
        """Load a ``tokenizers`` JSON file. Raises ``ValueError`` unless the tokenizer is plain byte-level BPE."""
        tokenizer = Tokenizer.from_file(str(path))
        settings = json.loads(tokenizer.to_str())
        _require_supported(settings)
        vocab = settings["model"]["vocab"]
        suffix = settings["model"]["end_of_word_suffix"] or ""
        alphabet = np.zeros((max(map(ord, ByteLevel.alphabet())) + 1, 2), np.int64)
        for character in ByteLevel.alphabet():
            alphabet[ord(character)] = vocab[character], vocab[character + suffix]
        pairs = settings["model"]["merges"]
        merges = MergeTable(
            pd.Index(
                [vocab[left] << 32 | vocab[right] for left, right in pairs], np.int64
            ),
            np.array([vocab[left + right] for left, right in pairs], np.int32),
        )
        added_tokens = sorted(
            (token["content"] for token in settings["added_tokens"]),
            key=len,
            reverse=True,
        )
        pattern = (
            re.compile("|".join(map(re.escape, added_tokens))) if added_tokens else None
        )
        return cls(
            tokenizer.normalizer, tokenizer.pre_tokenizer, pattern, alphabet, merges
        )

    def count(self, text: Column | str = "text") -> Column:
        """Count tokens in the full text without adding BOS or EOS. A special token counts as 1 and null as 0."""
        return map_text_slices(
            text,
            lambda: partial(_count_texts, StringCache(self.count_strings)),
            "bigint",
        )

    def count_strings(self, strings: pa.Array) -> np.ndarray:
        """Count tokens in an in-memory array of strings. Local counterpart of ``count``."""
        all_pre_tokens = []
        pre_token_counts = []
        added_counts = []
        for string in strings.to_pylist():
            parts = self.added_tokens.split(string) if self.added_tokens else [string]
            pre_tokens = [
                pre_token for part in parts for pre_token in self._pre_tokens(part)
            ]
            all_pre_tokens += pre_tokens
            pre_token_counts.append(len(pre_tokens))
            added_counts.append(len(parts) - 1)
        encoded = EncodedWords.encode(
            pa.array(all_pre_tokens, pa.string()), np.array(pre_token_counts, np.int64)
        )
        characters, lengths = code_points(encoded.vocabulary)
        is_last = np.zeros(len(characters), np.intp)
        is_last[np.cumsum(lengths) - 1] = 1
        token_counts = self.merges.surviving(
            self.alphabet[characters, is_last], lengths
        )
        return reduce_runs(
            np.add, token_counts[encoded.codes], encoded.counts
        ) + np.array(added_counts, np.int64)

    def _pre_tokens(self, string: str) -> list[str]:
        normalized = (
            string if self.normalizer is None else self.normalizer.normalize_str(string)
        )
        return [
            pre_token
            for pre_token, _ in self.pre_tokenizer.pre_tokenize_str(normalized)
        ]


def _count_texts(count_distinct: StringCache, texts: pa.Array) -> pa.Array:
    chunks = _split_before_spaces(texts)
    return pa.array(
        reduce_runs(
            np.add, count_distinct(chunks.vocabulary)[chunks.codes], chunks.counts
        )
    )


def _split_before_spaces(texts: pa.Array) -> EncodedWords:
    """Split before each space adjacent to a visible ASCII character. Pre-tokens never cross these boundaries."""
    data, lengths = utf8_bytes(texts)
    is_visible = (data > 0x20) & (data < 0x7F)
    is_start = np.zeros(len(data), bool)
    is_start[1:-1] = (data[1:-1] == 0x20) & (is_visible[:-2] | is_visible[2:])
    is_start[run_starts(lengths)[lengths > 0]] = True
    starts = np.flatnonzero(is_start)
    chunks = to_binary_array(data, np.diff(starts, append=len(data))).view(pa.string())
    return EncodedWords.encode(
        chunks, np.diff(np.searchsorted(starts, np.cumsum(lengths)), prepend=0)
    )


def _drop_overlapping_pairs(positions: np.ndarray) -> np.ndarray:
    """Keep every other pair in a run of overlapping pairs (as in ``aaaa``), starting from the left."""
    starts, lengths = find_equal_runs(positions - np.arange(len(positions)))
    return positions[concat_ranges(np.zeros_like(starts), lengths) % 2 == 0]


def _require_supported(settings: dict) -> None:
    model = settings["model"]
    pre_tokenizer = settings["pre_tokenizer"] or {}
    last_step = pre_tokenizer.get("pretokenizers", [pre_tokenizer])[-1]
    if (
        model["type"] != "BPE"
        or last_step.get("type") != "ByteLevel"
        or last_step["add_prefix_space"]
    ):
        raise ValueError("the tokenizer must be byte-level BPE without a prefix space")
    unsupported = [name for name in UNSUPPORTED_MODEL_SETTINGS if model.get(name)]
    for token in settings["added_tokens"]:
        if " " in token["content"] or any(
            token[name] for name in UNSUPPORTED_TOKEN_SETTINGS
        ):
            unsupported.append(f"added token {token['content']!r}")
    if unsupported:
        raise ValueError(
            f"the tokenizer has settings that are not supported: {', '.join(unsupported)}"
        )
