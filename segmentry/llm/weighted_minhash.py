"""Weighted MinHash signatures and similarity checks for the shingle vectors within a single task."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa

from segmentry.llm.ragged import (
    slice_by_size,
    concat_ranges,
    reduce_runs,
    splitmix64,
    run_starts,
)

ENTRIES_PER_CHUNK = 1 << 14
UNIFORM_BITS = 21
# Lower bound on the private weight, to avoid taking log(0).
MIN_WEIGHT = 1e-20
ROUNDING_TOLERANCE = 1e-9


def consistent_samples(
    elements: np.ndarray,
    weights: np.ndarray,
    lengths: np.ndarray,
    num_samples: int,
    seed: int,
) -> np.ndarray:
    """Draw ``num_samples`` samples per non-empty vector using improved consistent weighted sampling (Ioffe, 2010).

    The probability that two vectors produce the same sample equals their weighted Jaccard similarity. Each sample is
    a 32-bit hash of an element and its quantized weight. Random values are derived by hashing the element, so no
    lookup table is needed.
    """
    samples = np.zeros((len(lengths), num_samples), np.uint64)
    starts = run_starts(lengths)
    salts = splitmix64(
        splitmix64(np.array([seed])) + np.arange(num_samples, dtype=np.uint64)
    )
    for rows in slice_by_size(lengths, ENTRIES_PER_CHUNK):
        entries = slice(starts[rows.start], starts[rows.start] + lengths[rows].sum())
        element_ids = elements[entries].astype(np.uint64)
        log_weights = np.log(weights[entries]).astype(np.float32)
        for sample_idx, salt in enumerate(salts):
            first_hash = splitmix64(element_ids ^ salt)
            second_hash = splitmix64(first_hash)
            step_size = -np.log(
                _hash_to_uniform(first_hash, 0) * _hash_to_uniform(first_hash, 1)
            )
            scale = -np.log(
                _hash_to_uniform(second_hash, 0) * _hash_to_uniform(second_hash, 1)
            )
            offset = _hash_to_uniform(first_hash, 2)
            quantized = np.floor(log_weights / step_size + offset)
            cost = scale * np.exp(step_size * (offset - quantized - 1))
            sample_hash = (second_hash >> 32).astype(np.uint32) + quantized.astype(
                np.int32
            ).view(np.uint32)
            # Positive floats sort like their bit patterns, so the packed minimum holds the lowest-cost sample's hash.
            packed = cost.view(np.uint32).astype(np.uint64) << 32 | sample_hash
            samples[rows, sample_idx] = np.minimum.reduceat(
                packed, starts[rows] - entries.start
            )
    return samples & 0xFFFFFFFF


def band_hashes(
    vectors: pa.RecordBatch, num_bands: int, rows_per_band: int, seed: int
) -> pa.Array:
    """Return one hash per LSH band for each vector, treating its private shingles as a single weighted element."""
    lengths = vectors["shingles"].value_lengths().to_numpy().astype(np.int64)
    starts = run_starts(lengths)
    private_ids = splitmix64(vectors["id"].to_numpy()).view(np.int64)
    private_weights = np.maximum(vectors["private"].to_numpy(), MIN_WEIGHT)
    elements = np.insert(vectors["shingles"].flatten().to_numpy(), starts, private_ids)
    weights = np.insert(
        vectors["weights"].flatten().to_numpy(), starts, private_weights
    )
    samples = consistent_samples(
        elements, weights, lengths + 1, num_bands * rows_per_band, seed
    )
    hashes = splitmix64(np.arange(num_bands))
    for row in np.hsplit(samples, rows_per_band):
        hashes = splitmix64(hashes ^ row)
    return pa.ListArray.from_arrays(
        np.arange(len(vectors) + 1) * num_bands, hashes.view(np.int64).ravel()
    )


def find_spanning_edges(vectors: pa.Table, threshold: float) -> pa.Table:
    """Return the edges (``a``, ``b``) of a spanning forest of the document similarity graph.

    Two documents match if they share a band hash and their weighted Jaccard similarity is at least ``threshold``.
    Pairs in the same ``known`` component are already connected, and pairs on the same ``side`` are compared elsewhere.
    Documents with the lowest ``rarity`` are processed first, since they have the most matches and so prune the most
    comparisons.
    """
    vectors = (
        vectors.sort_by([("rarity", "ascending"), ("id", "ascending")])
        .combine_chunks()
        .to_batches()[0]
    )
    ids, sides, labels = (
        vectors[name].to_numpy().copy() for name in ("id", "side", "known")
    )
    bands = vectors["bands"].flatten().to_numpy().reshape(len(ids), -1)
    lengths = vectors["shingles"].value_lengths().to_numpy().astype(np.int64)
    starts = run_starts(lengths)
    shingles, unique_shingles = pd.factorize(vectors["shingles"].flatten().to_numpy())
    weights = vectors["weights"].flatten().to_numpy()
    max_overlap = reduce_runs(np.add, weights, lengths)
    # A pair meets the threshold when its weighted overlap is at least the sum of both documents' cutoffs.
    cutoffs = (max_overlap + vectors["private"].to_numpy()) * (
        threshold / (1 + threshold) - ROUNDING_TOLERANCE
    )

    edges = [np.zeros((2, 0), np.int64)]
    doc_weights = np.zeros(len(unique_shingles))
    for doc in range(len(ids) - 1):
        candidates = doc + np.flatnonzero(
            (labels[doc:] != labels[doc]) & (sides[doc:] != sides[doc])
        )
        candidates = candidates[
            np.minimum(max_overlap[candidates], max_overlap[doc])
            >= cutoffs[candidates] + cutoffs[doc]
        ]
        candidates = candidates[(bands[candidates] == bands[doc]).any(axis=1)]
        if not len(candidates):
            continue
        doc_slice = slice(starts[doc], starts[doc] + lengths[doc])
        entries = concat_ranges(starts[candidates], lengths[candidates])
        doc_weights[shingles[doc_slice]] = weights[doc_slice]
        overlap = reduce_runs(
            np.add,
            np.minimum(doc_weights[shingles[entries]], weights[entries]),
            lengths[candidates],
        )
        doc_weights[shingles[doc_slice]] = 0
        matches = candidates[overlap >= cutoffs[candidates] + cutoffs[doc]]
        matched_labels, first_indices = np.unique(labels[matches], return_index=True)
        edges.append(
            np.stack(
                [np.full(len(matched_labels), ids[doc]), ids[matches[first_indices]]]
            )
        )
        labels[np.isin(labels, matched_labels)] = labels[doc]
    return pa.table(list(np.hstack(edges)), ["a", "b"])


def _hash_to_uniform(hashes: np.ndarray, field_idx: int) -> np.ndarray:
    """Map one of the three bit fields of each hash to a uniform value in the open interval (0, 1)."""
    bits = (hashes >> (field_idx * UNIFORM_BITS)).astype(np.int32) & (
        (1 << UNIFORM_BITS) - 1
    )
    return (bits.astype(np.float32) + 0.5) * 2.0**-UNIFORM_BITS
