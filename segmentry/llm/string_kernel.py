"""A support vector machine (SVM) for short strings using the gap-weighted subsequence kernel (Lodhi et al., 2002).

Two strings are similar if they share character subsequences, which need not be contiguous. Each skipped character
scales a match by a decay factor. The SVM is trained on Nyström features (Williams and Seeger, 2001), so its
decision function is a weighted sum of kernel values against a set of landmark strings.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from segmentry.llm.ragged import (
    find_equal_runs,
    run_ids,
    slice_by_size,
    concat_ranges,
    splitmix64,
    run_starts,
)
from segmentry.llm.texts import byte_lengths, code_points

# Each subsequence occurrence is packed into 64 bits: string index, subsequence hash and gap count.
HASH_BITS = 48
GAP_BITS = 4
# Batch size in bytes, which also keeps string indices within the remaining 12 bits.
PORTION_BYTES = 8192
NEWTON_STEPS = 50


class SubsequenceVectors(NamedTuple):
    """Sparse unit vectors in COO format: string ``owners[i]`` has ``weights[i]`` for subsequence ``hashes[i]``."""

    owners: np.ndarray
    hashes: np.ndarray
    weights: np.ndarray


@dataclass(frozen=True)
class SubsequenceKernel:
    """A kernel over subsequences of the given ``lengths`` that skip at most ``max_gaps`` characters.

    Each gap multiplies the weight by ``decay``. String boundaries count as characters. Because gaps are bounded, the
    running time is linear in the string length.
    """

    lengths: tuple[int, ...] = (3, 4)
    max_gaps: int = 3
    decay: float = 0.9

    def embed(self, strings: pa.Array) -> SubsequenceVectors:
        """Embed one batch of strings (see ``_batch_slices``) as vectors whose inner products equal the kernel."""
        characters, sizes = code_points(strings)
        padded = np.zeros((sizes + 2).sum(), np.uint64)
        padded[concat_ranges(run_starts(sizes + 2) + 1, sizes)] = characters + 1
        row_bits = run_ids(sizes + 2).astype(np.uint64) << (HASH_BITS + GAP_BITS)
        hash_bits = [
            splitmix64(padded << 8 | pos) >> (64 - HASH_BITS) << GAP_BITS
            for pos in range(max(self.lengths))
        ]
        occurrences = []
        for length in self.lengths:
            for offsets in combinations(range(1, length + self.max_gaps), length - 1):
                count = max(len(padded) - offsets[-1], 0)
                packed = (
                    hash_bits[0][:count]
                    | row_bits[:count]
                    | np.uint64(offsets[-1] + 1 - length)
                )
                for pos, offset in enumerate(offsets, 1):
                    packed ^= hash_bits[pos][offset : offset + count]
                occurrences.append(packed[row_bits[:count] == row_bits[offsets[-1] :]])
        packed = np.sort(np.concatenate(occurrences))
        penalties = self.decay ** np.arange(self.max_gaps + 1)
        entries = (packed >> GAP_BITS).view(np.int64)
        starts, _ = find_equal_runs(entries)
        weights = np.add.reduceat(
            penalties[packed.view(np.int64) & ((1 << GAP_BITS) - 1)], starts
        )
        entries = entries[starts]
        rows = entries >> HASH_BITS
        weights /= np.sqrt(np.bincount(rows, weights * weights))[rows]
        return SubsequenceVectors(rows, entries & ((1 << HASH_BITS) - 1), weights)

    def embed_all(self, strings: pa.Array) -> SubsequenceVectors:
        """Embed a non-empty array of strings in batches and sort the entries by subsequence hash."""
        batches = [
            (rows.start, self.embed(strings[rows])) for rows in _batch_slices(strings)
        ]
        row_ids, hashes, weights = map(
            np.concatenate,
            zip(*[(start + ids, *rest) for start, (ids, *rest) in batches]),
        )
        order = np.argsort(hashes, kind="stable")
        return SubsequenceVectors(row_ids[order], hashes[order], weights[order])

    def gram(self, strings: pa.Array, landmarks: pa.Array) -> np.ndarray:
        """Compute the Gram matrix between ``strings`` and ``landmarks``."""
        landmark_vectors = self.embed_all(landmarks)
        starts, sizes = find_equal_runs(landmark_vectors.hashes)
        hash_index = pd.Index(landmark_vectors.hashes[starts])
        gram = np.zeros((len(strings), len(landmarks)))
        for rows in _batch_slices(strings):
            vectors = self.embed(strings[rows])
            positions = hash_index.get_indexer(vectors.hashes)
            counts = np.where(positions < 0, 0, sizes[positions])
            matches = concat_ranges(starts[positions], counts)
            flat_idx = (
                np.repeat(vectors.owners * len(landmarks), counts)
                + landmark_vectors.owners[matches]
            )
            products = (
                np.repeat(vectors.weights, counts) * landmark_vectors.weights[matches]
            )
            gram[rows] = np.bincount(flat_idx, products, gram[rows].size).reshape(
                -1, len(landmarks)
            )
        return gram


@dataclass(frozen=True)
class StringSVM:
    """A trained SVM whose weighted landmark vectors are pre-aggregated into one weight per subsequence."""

    kernel: SubsequenceKernel
    subsequences: pd.Index
    weights: np.ndarray
    bias: float

    def margins(self, strings: pa.Array) -> np.ndarray:
        """Return each string's decision value: at least 1 is a confident positive, at most -1 a confident negative."""
        margins = np.full(len(strings), self.bias)
        weights = np.append(self.weights, 0.0)
        for rows in _batch_slices(strings):
            vectors = self.kernel.embed(strings[rows])
            products = (
                vectors.weights * weights[self.subsequences.get_indexer(vectors.hashes)]
            )
            margins[rows] += np.bincount(
                vectors.owners, products, rows.stop - rows.start
            )
        return margins


def fit_string_svm(
    kernel: SubsequenceKernel,
    strings: pa.Array,
    labels: np.ndarray,
    costs: np.ndarray,
    landmarks: pa.Array,
) -> StringSVM:
    """Fit an SVM to ``labels`` of 1 and -1 by minimising the squared hinge loss, weighted per sample by ``costs``.

    The bias is fixed at -1 so that a string that resembles no landmark is a confident negative.
    """
    eigenvalues, eigenvectors = np.linalg.eigh(kernel.gram(landmarks, landmarks))
    whitening = eigenvectors[:, eigenvalues > 1e-6] / np.sqrt(
        eigenvalues[eigenvalues > 1e-6]
    )
    features = kernel.gram(strings, landmarks) @ whitening
    coefficients = whitening @ _minimise_squared_hinge(
        features, labels, costs, bias=-1.0
    )
    vectors = kernel.embed_all(landmarks)
    starts, _ = find_equal_runs(vectors.hashes)
    weights = np.add.reduceat(vectors.weights * coefficients[vectors.owners], starts)
    return StringSVM(kernel, pd.Index(vectors.hashes[starts]), weights, bias=-1.0)


def _minimise_squared_hinge(
    features: np.ndarray, labels: np.ndarray, costs: np.ndarray, bias: float
) -> np.ndarray:
    """Fit weights with the primal Newton method (Keerthi and DeCoste, 2005).

    Each step solves a least-squares problem on the active set of rows that violate the margin.
    """

    def slack(weights: np.ndarray) -> np.ndarray:
        return np.maximum(0, 1 - labels * (features @ weights + bias))

    def objective(weights: np.ndarray) -> float:
        return weights @ weights + costs @ slack(weights) ** 2

    weights = np.zeros(features.shape[1])
    for _ in range(NEWTON_STEPS):
        active = slack(weights) > 0
        scale = np.sqrt(costs[active])
        rows = features[active] * scale[:, None]
        step = (
            np.linalg.solve(
                rows.T @ rows + np.eye(len(weights)),
                (scale * (labels[active] - bias)) @ rows,
            )
            - weights
        )
        new_weights = min(
            (weights + step / 2**halvings for halvings in range(10)), key=objective
        )
        if objective(new_weights) > objective(weights) * (1 - 1e-4):
            break
        weights = new_weights
    return weights


def _batch_slices(strings: pa.Array) -> list[slice]:
    return slice_by_size(byte_lengths(strings) + 2, PORTION_BYTES)
