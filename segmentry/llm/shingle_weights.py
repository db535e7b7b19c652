"""Build TF-IDF vectors of word shingles using exact corpus-wide document frequencies.

Texts are hash-partitioned into blocks and shingles into buckets, both of bounded size. Each block sends its partial
document frequencies to the buckets. Each bucket sums them and returns totals only for the few shingles that occur in
more than one text. Shingles are shuffled in packed binary form, and even one that occurs in every text needs only one
entry per block.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from segmentry.llm.memory import release_memory
from segmentry.llm.ragged import (
    find_equal_runs,
    run_ids,
    reduce_runs,
    splitmix64,
    run_starts,
)
from segmentry.llm.texts import EncodedWords, to_binary_array, utf8_bytes

BLOCK_BYTES = 2 << 20
BLOCKS_PER_BUCKET = 3
# Shingle keys only need to be unique within a bucket, a block or a pair of texts.
KEY_BYTES = 6
COUNTS_SCHEMA = "recipient bigint, sender bigint, keys binary, counts binary"
VECTOR_SCHEMA = "id bigint, shingles array<bigint>, weights array<double>, private double, rarity double"


def build_shingle_vectors(
    texts: DataFrame,
    n_texts: int,
    n_bytes: int,
    shingle_size: int,
    min_shared: float = 0.0,
) -> DataFrame:
    """Build a TF-IDF vector per ``id`` and ``text``, given ``n_texts`` texts totalling about ``n_bytes``.

    A shingle's weight is its term frequency times ``1 + ln((1 + n_texts) / (1 + document frequency))``. ``shingles``
    and ``weights`` list the shingles shared with other texts, ``private`` is the total weight of the rest, and
    ``rarity`` is the mean weight per occurrence. Texts that share no shingles, or less than ``min_shared`` of their
    weight, are dropped because their weighted Jaccard similarity cannot reach that threshold.

    As a near-duplicate cluster grows, the IDF of its shared shingles falls while that of each edit stays high. To keep
    cluster size from reducing similarity, each text's IDF values are capped at the level reached by the most frequent
    ``min_shared`` fraction of its shingles. More frequent shingles, such as boilerplate, keep their lower weights.
    """
    n_blocks = max(1, math.ceil(n_bytes / BLOCK_BYTES))
    stages = _TfidfStages(
        n_texts, shingle_size, min_shared, math.ceil(n_blocks / BLOCKS_PER_BUCKET)
    )
    blocks = texts.select(
        pmod(xxhash64("id"), lit(n_blocks)).alias("block"), "id", "text"
    ).repartition("block")
    partials = (
        blocks.toDF(*blocks.columns)
        .groupBy("block")
        .applyInArrow(lambda block: stages.ask(block), COUNTS_SCHEMA)
    )
    totals = partials.groupBy("recipient").applyInArrow(
        _aggregate_shared_counts, COUNTS_SCHEMA
    )
    cogrouped = (
        blocks.toDF(*blocks.columns)
        .groupBy("block")
        .cogroup(totals.groupBy("recipient"))
    )
    return cogrouped.applyInArrow(
        lambda block, counts: stages.weigh(block, counts), VECTOR_SCHEMA
    )


@dataclass(frozen=True)
class _TfidfStages:
    n_texts: int
    words: int
    min_shared: float
    buckets: int

    def ask(self, block: pa.Table) -> pa.Table:
        _, _, hashes, _ = self._occurrences(block)
        offsets, counts = find_equal_runs(hashes)
        buckets = (splitmix64(hashes[offsets]) % self.buckets).astype(
            np.min_scalar_type(self.buckets)
        )
        order = np.argsort(buckets, kind="stable")
        starts, sizes = find_equal_runs(buckets[order])
        return _pack_counts(
            buckets[order[starts]],
            block["block"][0],
            _hashes_to_keys(hashes[offsets[order]]),
            counts[order],
            sizes,
        )

    def weigh(self, block: pa.Table, shared_counts: pa.Table) -> pa.Table:
        ids, text_idx, hashes, term_freq = self._occurrences(block)
        shared_keys, counts, _ = _unpack_counts(shared_counts)
        shared_keys, first_idx = np.unique(shared_keys, return_index=True)
        keys = _hashes_to_keys(hashes)
        doc_freq = np.append(counts[first_idx], 1)[
            pd.Index(shared_keys).get_indexer(keys)
        ]
        weights = term_freq * np.minimum(
            self._idf(doc_freq), self._ceilings(text_idx, doc_freq)[text_idx]
        )
        shared = np.bincount(text_idx, weights * (doc_freq > 1), len(ids)).astype(float)
        unshared = np.bincount(text_idx, weights * (doc_freq == 1), len(ids)).astype(
            float
        )
        is_candidate = (shared > 0) & (
            shared >= (self.min_shared - 1e-9) * (shared + unshared)
        )
        entries = np.flatnonzero((doc_freq > 1) & is_candidate[text_idx])
        entries = entries[np.argsort(text_idx[entries], kind="stable")]
        offsets = np.append(
            0,
            np.cumsum(np.bincount(text_idx[entries], minlength=len(ids))[is_candidate]),
        )
        return pa.table(
            {
                "id": ids[is_candidate],
                "shingles": pa.ListArray.from_arrays(offsets, keys[entries]),
                "weights": pa.ListArray.from_arrays(offsets, weights[entries]),
                "private": unshared[is_candidate],
                "rarity": (shared + unshared)[is_candidate]
                / np.bincount(text_idx, term_freq, len(ids))[is_candidate],
            }
        )

    def _idf(self, doc_freq: np.ndarray) -> np.ndarray:
        return 1 + np.log((1 + self.n_texts) / (1 + doc_freq))

    def _ceilings(self, text_idx: np.ndarray, doc_freq: np.ndarray) -> np.ndarray:
        """Return each text's IDF cap: its mean IDF between the ``min_shared ** 2`` and ``min_shared`` quantiles.

        A single quantile could change sharply between two texts that differ by only one shingle.
        """
        sizes = np.bincount(text_idx)
        max_idf = self._idf(np.ones(len(sizes)))
        if not 0 < self.min_shared < 1:
            return max_idf
        shared = np.flatnonzero(doc_freq > 1)
        shared = shared[np.lexsort((-doc_freq[shared], text_idx[shared]))]
        rows = text_idx[shared]
        ranks = np.arange(len(rows)) - run_starts(np.bincount(rows))[rows]
        low = self.min_shared**2 * sizes[rows]
        high = self.min_shared * sizes[rows]
        rank_weights = (np.clip(ranks + 1, low, high) - np.clip(ranks, low, high)) / (
            high - low
        )
        return max_idf - np.bincount(
            rows,
            rank_weights * (max_idf[rows] - self._idf(doc_freq[shared])),
            len(sizes),
        )

    def _occurrences(
        self, block: pa.Table
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return the block's ids, then arrays of text index, shingle hash and term frequency sorted by hash."""
        block = block.group_by("id", use_threads=False).aggregate([("text", "min")])
        hashes, counts = (
            EncodedWords.split(block["text_min"].combine_chunks())
            .plain()
            .shingles(self.words)
        )
        release_memory()
        unique_hashes, codes = np.unique(hashes, return_inverse=True)
        pairs = np.sort(codes << 32 | run_ids(counts))
        starts, term_freq = find_equal_runs(pairs)
        return (
            block["id"].to_numpy(),
            pairs[starts] & 0xFFFFFFFF,
            unique_hashes[pairs[starts] >> 32],
            term_freq,
        )


def _aggregate_shared_counts(bucket: pa.Table) -> pa.Table:
    keys, counts, sizes = _unpack_counts(bucket)
    codes, _ = pd.factorize(keys)
    totals = np.bincount(codes, counts)[codes]
    is_shared = totals > 1
    sizes = reduce_runs(np.add, is_shared.astype(np.int64), sizes)
    senders = bucket["sender"].to_numpy()[sizes > 0]
    return _pack_counts(
        senders,
        bucket["recipient"][0],
        keys[is_shared],
        totals[is_shared],
        sizes[sizes > 0],
    )


def _hashes_to_keys(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> (64 - 8 * KEY_BYTES)).astype("<i8")


def _pack_counts(
    recipients: np.ndarray,
    sender: pa.Scalar,
    keys: np.ndarray,
    counts: np.ndarray,
    sizes: np.ndarray,
) -> pa.Table:
    """Serialise keys and counts into one row per recipient, where row i holds the next ``sizes[i]`` entries."""
    return pa.table(
        {
            "recipient": recipients.astype(np.int64),
            "sender": pa.repeat(sender, len(recipients)),
            "keys": to_binary_array(
                keys.view(np.uint8).reshape(-1, 8)[:, :KEY_BYTES], sizes * KEY_BYTES
            ),
            "counts": to_binary_array(counts.astype("<i8"), sizes * 8),
        }
    )


def _unpack_counts(packed: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Deserialise the keys, counts and sizes written by ``_pack_counts``."""
    key_bytes, _ = utf8_bytes(packed["keys"].combine_chunks())
    counts, sizes = utf8_bytes(packed["counts"].combine_chunks())
    keys = np.pad(key_bytes.reshape(-1, KEY_BYTES), [(0, 0), (0, 8 - KEY_BYTES)])
    return keys.ravel().view("<i8"), counts.view("<i8"), sizes // 8
