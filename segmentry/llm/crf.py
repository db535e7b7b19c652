"""A linear-chain conditional random field with two labels, 0 and 1 (Lafferty et al., 2001)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from segmentry.llm.ragged import concat_ranges, run_starts
from segmentry.llm.training import Adam, sigmoid

CHAIN_LENGTH = 12
CHAINS_PER_STEP = 256


@dataclass(frozen=True)
class LinearChainCRF:
    """A binary CRF with emission score ``features @ weights`` for label 1 and ``transitions[a, b]`` from a to b."""

    weights: np.ndarray
    transitions: np.ndarray

    def marginals(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for every item in chains of the given lengths, using forward-backward."""
        emissions, forward, backward = self._messages(features, lengths)
        return sigmoid(emissions + forward + backward)

    def gradients(
        self, features: np.ndarray, labels: np.ndarray, lengths: np.ndarray
    ) -> list[np.ndarray]:
        """Return per-item negative log-likelihood gradients: expected minus observed feature and transition counts."""
        emissions, forward, backward = self._messages(features, lengths)
        left_indices = concat_ranges(run_starts(lengths), np.maximum(lengths - 1, 0))
        pair_scores = np.tile(self.transitions, (len(left_indices), 1, 1))
        pair_scores[:, 1, :] += (emissions + forward)[left_indices, None]
        pair_scores[:, :, 1] += (emissions + backward)[left_indices + 1, None]
        pair_scores = np.exp(pair_scores - pair_scores.max(axis=(1, 2), keepdims=True))
        expected = (pair_scores / pair_scores.sum(axis=(1, 2), keepdims=True)).sum(
            axis=0
        )
        observed = np.bincount(
            2 * labels[left_indices] + labels[left_indices + 1], minlength=4
        ).reshape(2, 2)
        errors = sigmoid(emissions + forward + backward) - labels
        return [errors @ features / len(labels), (expected - observed) / len(labels)]

    def _messages(
        self, features: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each item's emission score, forward message and backward message, as log-odds for label 1."""
        emissions = features @ self.weights
        backward = _forward_messages(
            emissions[::-1], lengths[::-1], self.transitions.T
        )[::-1]
        return (
            emissions,
            _forward_messages(emissions, lengths, self.transitions),
            backward,
        )


def fit_crf(
    features: np.ndarray, labels: np.ndarray, steps: int, penalty: float, seed: int
) -> LinearChainCRF:
    """Fit a CRF by maximum likelihood on random subsequences of one long labelled chain, with an L2 ``penalty``."""
    crf = LinearChainCRF(np.zeros(features.shape[1]), np.zeros((2, 2)))
    length = min(CHAIN_LENGTH, len(labels))
    if length == 0:
        return crf
    rng = np.random.default_rng(seed)
    lengths = np.full(CHAINS_PER_STEP, length)
    parameters = [crf.weights, crf.transitions]
    optimizer = Adam(parameters, 0.1, steps)
    for _ in range(steps):
        batch_indices = concat_ranges(
            rng.integers(len(labels) - length + 1, size=CHAINS_PER_STEP), lengths
        )
        gradients = crf.gradients(
            features[batch_indices], labels[batch_indices], lengths
        )
        optimizer.step(
            [
                gradient + penalty * parameter
                for gradient, parameter in zip(gradients, parameters)
            ]
        )
    return crf


def _forward_messages(
    emissions: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Return forward messages as log-odds. Chains are concatenated and kept independent by zero log-potentials."""
    log_potentials = np.tile(transitions, (len(emissions), 1, 1))
    log_potentials[1:, 1, :] += emissions[:-1, None]
    log_potentials[run_starts(lengths)[lengths > 0]] = 0
    return _scan_messages(log_potentials)


def _scan_messages(log_potentials: np.ndarray) -> np.ndarray:
    """Return the log-odds after each edge of a chain, where ``log_potentials[i, a, b]`` scores the step from a to b.

    Uses a prefix scan (Blelloch, 1990): combining adjacent edges gives every other message from a chain of half the
    length. Total work is linear, and a chain of a million items takes twenty levels of recursion.
    """
    messages = np.zeros(len(log_potentials))
    if len(log_potentials) > 1:
        first = log_potentials[:-1:2]
        second = log_potentials[1::2]
        combined = np.logaddexp(
            first[:, :, :1] + second[:, :1, :], first[:, :, 1:] + second[:, 1:, :]
        )
        messages[1::2] = _scan_messages(combined - combined[:, :1, :1])
    incoming = np.append(0, messages[1:-1:2])
    scores = np.logaddexp(
        log_potentials[::2, 0], log_potentials[::2, 1] + incoming[:, None]
    )
    messages[::2] = scores[:, 1] - scores[:, 0]
    return messages
