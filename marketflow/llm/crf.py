"""Binary linear-chain conditional random field (CRF), vectorised over a batch of sequences.

A label sequence's score is the sum of the emission scores at positions labelled 1, plus ``coupling`` for each pair
of adjacent positions with the same label.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from marketflow.llm.texts import window_starts


@dataclass(frozen=True)
class LinearChainCrf:
    """CRF parameters: the emission feature weights and the transition score for equal adjacent labels."""

    weights: np.ndarray
    coupling: float

    def marginals(self, features: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return the marginal probability of label 1 at each position of the sequences delimited by ``bounds``."""
        emissions = (features * self.weights).sum(axis=1)
        forward_messages, backward_messages = _forward_backward(
            emissions, bounds, self.coupling
        )
        return _sigmoid(forward_messages + emissions + backward_messages)


def fit_crf(
    features: np.ndarray, labels: np.ndarray, bounds: np.ndarray, l2_reg: float
) -> LinearChainCrf:
    """Fit a CRF by minimising the mean negative log-likelihood per position plus ``l2_reg / 2 * ||params||^2``."""

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        loss, gradient = negative_log_likelihood(params, features, labels, bounds)
        n_positions = max(len(labels), 1)
        return (
            loss / n_positions + l2_reg / 2 * params @ params,
            gradient / n_positions + l2_reg * params,
        )

    params = _minimize(objective, np.zeros(features.shape[1] + 1))
    return LinearChainCrf(params[:-1], float(params[-1]))


def negative_log_likelihood(
    params: np.ndarray, features: np.ndarray, labels: np.ndarray, bounds: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the negative log-likelihood of ``labels`` and its gradient. The last parameter is the coupling."""
    emissions = features @ params[:-1]
    coupling = params[-1]
    forward_messages, backward_messages = _forward_backward(emissions, bounds, coupling)
    forward = emissions + forward_messages
    backward = emissions + backward_messages
    left = window_starts(bounds, 2)[0]
    last = bounds[1:][np.diff(bounds) > 0] - 1

    log_partition = (
        np.logaddexp(coupling, forward[left]).sum()
        + np.logaddexp(0, forward[last]).sum()
    )
    n_equal = np.count_nonzero(labels[left] == labels[left + 1])
    alpha, beta = forward[left], backward[left + 1]
    expected_equal = _sigmoid(
        coupling + np.logaddexp(0, alpha + beta) - np.logaddexp(alpha, beta)
    ).sum()
    gradient = np.append(
        (_sigmoid(forward + backward_messages) - labels) @ features,
        expected_equal - n_equal,
    )
    return log_partition - emissions @ labels - coupling * n_equal, gradient


def _forward_backward(
    emissions: np.ndarray, bounds: np.ndarray, coupling: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the incoming forward and backward messages at each position, as log-odds."""
    n = len(emissions)
    # Run the backward pass as a forward pass over reversed sequences. Sort longest first so active ones form a prefix.
    emissions = np.concatenate([emissions, emissions[::-1]])
    starts = np.concatenate([bounds[:-1], 2 * n - bounds[1:]])
    lengths = np.tile(np.diff(bounds), 2)
    order = np.argsort(-lengths)
    starts, lengths = starts[order], lengths[order]
    messages = np.zeros(2 * n)
    for step, n_active in enumerate(
        np.searchsorted(-lengths, -np.arange(1, lengths.max(initial=0)))
    ):
        positions = starts[:n_active] + step
        belief = messages[positions] + emissions[positions]
        messages[positions + 1] = np.logaddexp(0, belief + coupling) - np.logaddexp(
            coupling, belief
        )
    return messages[:n], messages[n:][::-1]


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x: np.ndarray,
    max_iter: int = 80,
) -> np.ndarray:
    """Run L-BFGS with backtracking line search on a strictly convex objective that returns (value, gradient)."""
    value, gradient = objective(x)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=20)
    for _ in range(max_iter):
        if np.abs(gradient).max() < 1e-4:
            break
        direction, alphas = -gradient, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction = direction - alphas[-1] * grad_diff
        if history:
            step, grad_diff = history[-1]
            direction = direction * (step @ grad_diff / (grad_diff @ grad_diff))
        for (step, grad_diff), alpha in zip(history, reversed(alphas)):
            direction = (
                direction + (alpha - grad_diff @ direction / (step @ grad_diff)) * step
            )
        while (trial := objective(x + direction))[
            0
        ] > value + 1e-4 * gradient @ direction:
            direction = direction / 2
        history.append((direction, trial[1] - gradient))
        x, (value, gradient) = x + direction, trial
    return x
