"""Cumulative-link (proportional odds) regression on sparse rows (McCullagh, 1980).

All grades share one weight vector: P(grade > k) = sigmoid(score - thresholds[k]).
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class SparseRows:
    """A sparse feature matrix stored as concatenated rows. Every row has at least one entry."""

    sizes: np.ndarray
    features: np.ndarray
    values: np.ndarray

    def dot(self, weights: np.ndarray) -> np.ndarray:
        """Return the dot product of each row with `weights`."""
        row_offsets = np.cumsum(self.sizes) - self.sizes
        return np.add.reduceat(weights.take(self.features) * self.values, row_offsets)

    def weighted_sum(self, row_weights: np.ndarray, num_features: int) -> np.ndarray:
        """Return the weighted sum of the rows as a dense vector."""
        return np.bincount(
            self.features,
            np.repeat(row_weights, self.sizes) * self.values,
            num_features,
        )


def tail_probabilities(scores: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Return P(level >= k) for each score and level k, decreasing from 1 at the lowest level."""
    cutpoints = np.concatenate([[-np.inf], thresholds])
    return _sigmoid(scores[:, None] - cutpoints)


def fit_cumulative_link(
    rows: SparseRows, labels: np.ndarray, prior_scales: np.ndarray, iterations: int
) -> tuple[np.ndarray, np.ndarray]:
    """Fit MAP weights and increasing thresholds to `labels`, which must cover 0..k with k > 0.

    Each weight has a normal prior whose standard deviation is given by `prior_scales`. Thresholds
    are parameterized as the first threshold and the logs of the gaps, which keeps them ordered.
    """
    num_features = len(prior_scales)

    def unpack_params(params: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return params[:num_features] * prior_scales, np.cumsum(
            [params[num_features], *np.exp(params[num_features + 1 :])]
        )

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, thresholds = unpack_params(params)
        cutpoints = np.concatenate([[-np.inf], thresholds, [np.inf]])
        scores = rows.dot(weights)
        upper = cutpoints[labels + 1] - scores
        lower = cutpoints[labels] - scores
        # Factor sigmoid(upper) - sigmoid(lower) into three terms to avoid catastrophic cancellation.
        gap_factor = -np.expm1(lower - upper)
        loss = np.sum(
            np.logaddexp(0, -upper) + np.logaddexp(0, lower) - np.log(gap_factor)
        )
        grad_upper = 1 - 1 / gap_factor - _sigmoid(-upper)
        grad_lower = _sigmoid(lower) + 1 / gap_factor - 1
        grad_thresholds = (
            np.bincount(labels, grad_upper)[:-1] + np.bincount(labels, grad_lower)[1:]
        )
        grad_threshold_params = np.cumsum(grad_thresholds[::-1])[::-1] * np.concatenate(
            [[1], np.diff(thresholds)]
        )
        grad_weights = params[:num_features] - prior_scales * rows.weighted_sum(
            grad_upper + grad_lower, num_features
        )
        return loss + params[:num_features] @ params[:num_features] / 2, np.concatenate(
            [grad_weights, grad_threshold_params]
        )

    return unpack_params(
        _minimize(objective, np.zeros(num_features + labels.max()), iterations)
    )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def _minimize(objective: Callable, params: np.ndarray, iterations: int) -> np.ndarray:
    """Minimize `objective` using L-BFGS with a backtracking line search."""
    history: deque[tuple[np.ndarray, np.ndarray, float]] = deque(maxlen=8)
    loss, gradient = objective(params)
    for _ in range(iterations):
        step = -_newton_direction(gradient, history)
        while not (trial := objective(params + step))[0] <= loss + 1e-4 * (
            gradient @ step
        ):
            step /= 2
        grad_delta = trial[1] - gradient
        if (curvature := step @ grad_delta) > 0:
            history.append((step, grad_delta, curvature))
        params, improvement, (loss, gradient) = params + step, loss - trial[0], trial
        if improvement <= 1e-6 * loss:
            break
    return params


def _newton_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1.0)
    direction, alphas = gradient.copy(), []
    for step, grad_delta, curvature in reversed(history):
        alphas.append(step @ direction / curvature)
        direction -= alphas[-1] * grad_delta
    _, grad_delta, curvature = history[-1]
    direction *= curvature / (grad_delta @ grad_delta)
    for step, grad_delta, curvature in history:
        direction += (alphas.pop() - grad_delta @ direction / curvature) * step
    return direction
