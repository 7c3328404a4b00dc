"""A linear-chain conditional random field (CRF) with binary labels: bad (0) and good (1).

Chains are concatenated in one array, delimited by ``offsets``, and processed in lockstep. With binary labels, each
message is a scalar: the log odds of good versus bad.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _forward_messages(
    emissions: np.ndarray, offsets: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Compute each item's forward message: the log odds contributed by the preceding items in its chain."""
    order = np.argsort(-np.diff(offsets), kind="stable")
    starts = offsets[order]
    lengths = np.diff(offsets)[order]
    active_counts = np.searchsorted(-lengths, -np.arange(1, lengths.max(initial=0)))
    (bad_bad, bad_good), (good_bad, good_good) = transitions
    messages = np.zeros(len(emissions))
    for step, count in enumerate(active_counts):
        pos = starts[:count] + step
        log_odds = emissions[pos] + messages[pos]
        messages[pos + 1] = np.logaddexp(bad_good, log_odds + good_good) - np.logaddexp(
            bad_bad, log_odds + good_bad
        )
    return messages


def _minimize_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x: np.ndarray,
    max_iter: int,
) -> np.ndarray:
    """Minimize a convex ``objective`` that returns its value and gradient, using L-BFGS with backtracking line search."""
    (value, gradient), history = objective(x), deque(maxlen=10)
    for _ in range(max_iter):
        direction, alphas = -gradient, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction = direction - alphas[-1] * grad_diff
        if history:
            step, grad_diff = history[-1]
            direction = direction * (step @ grad_diff) / (grad_diff @ grad_diff)
        for (step, grad_diff), alpha in zip(history, reversed(alphas)):
            direction = (
                direction + (alpha - grad_diff @ direction / (step @ grad_diff)) * step
            )
        while (slope := gradient @ direction) < -1e-10:
            new_value, new_gradient = objective(x + direction)
            if new_value <= value + 1e-4 * slope:
                break
            direction = direction / 2
        else:
            return x
        history.append((direction, new_gradient - gradient))
        x = x + direction
        value = new_value
        gradient = new_gradient
    return x


@dataclass(frozen=True)
class ChainCrf:
    """A CRF that scores ``features @ weights`` per good item and ``transitions[a, b]`` per adjacent label pair."""

    weights: np.ndarray
    transitions: np.ndarray

    def _forward_backward(
        self, features: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        emissions = features @ self.weights
        backward = _forward_messages(
            emissions[::-1], len(emissions) - offsets[::-1], self.transitions.T
        )[::-1]
        return (
            emissions,
            _forward_messages(emissions, offsets, self.transitions),
            backward,
        )

    def marginals(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the marginal probability that each item is good, given its whole chain."""
        return _sigmoid(sum(self._forward_backward(features, offsets)))

    def loss(
        self, features: np.ndarray, offsets: np.ndarray, labels: np.ndarray
    ) -> tuple[float, np.ndarray]:
        """Return the negative log-likelihood of ``labels`` and its gradient (weights first, then transitions)."""
        emissions, forward, backward = self._forward_backward(features, offsets)
        is_last = np.zeros(len(labels), bool)
        is_last[offsets[offsets > 0] - 1] = True
        prefix_logits = forward + emissions
        suffix_logits = backward + emissions
        steps = np.flatnonzero(~is_last)

        (bad_bad, _), (good_bad, _) = self.transitions
        log_z = (
            np.logaddexp(bad_bad, prefix_logits[steps] + good_bad).sum()
            + np.logaddexp(0, prefix_logits[is_last]).sum()
        )
        observed = np.bincount(2 * labels[steps] + labels[steps + 1], minlength=4)
        score = emissions @ labels + observed @ self.transitions.ravel()

        left = prefix_logits[steps]
        right = suffix_logits[steps + 1]
        joint = np.stack(
            (np.zeros(len(steps)), right, left, left + right)
        ) + self.transitions.reshape(4, 1)
        joint = np.exp(joint - joint.max(axis=0))
        expected = (joint / joint.sum(axis=0)).sum(axis=1)
        return log_z - score, np.concatenate(
            (
                (_sigmoid(prefix_logits + backward) - labels) @ features,
                expected - observed,
            )
        )

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        offsets: np.ndarray,
        labels: np.ndarray,
        penalty: float = 1.0,
        max_iter: int = 100,
    ) -> ChainCrf:
        """Fit a CRF to ``labels`` by maximum likelihood, with L2 regularization of strength ``penalty``."""

        def build_model(parameters: np.ndarray) -> ChainCrf:
            return cls(parameters[:-4], parameters[-4:].reshape(2, 2))

        def objective(parameters: np.ndarray) -> tuple[float, np.ndarray]:
            (loss, gradient), count = build_model(parameters).loss(
                features, offsets, labels
            ), max(len(labels), 1)
            return (loss + penalty / 2 * parameters @ parameters) / count, (
                gradient + penalty * parameters
            ) / count

        return build_model(
            _minimize_lbfgs(objective, np.zeros(features.shape[1] + 4), max_iter)
        )
