"""Cumulative-link ordinal regression on sparse counts (McCullagh, 1980).

P(level > k) = sigmoid(score - threshold[k]), where the score is the sum of the weights of the
features present. All thresholds share the weights, so the probabilities are monotonic in k.
"""

import numpy as np
import pyarrow as pa

from wiretally.llm.batches import list_parent_indices

_MAX_ITERATIONS = 300
_TOLERANCE = 1e-3


def sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2


def fit_cumulative_logit(
    feature_ids: pa.ListArray, levels: np.ndarray, features: int, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and ascending thresholds from each example's feature ids, one per occurrence.

    `levels` must contain every integer from 0 to its maximum. Weights are non-negative, so harmless
    words can't offset harmful ones, and an L1 penalty keeps most of them at 0. The solver is
    coordinate descent with damped Newton steps, skipping weights that would remain 0.
    """
    rows = list_parent_indices(feature_ids)
    columns = feature_ids.flatten().to_numpy()
    rows_by_column = rows[np.argsort(columns, kind="stable")]
    column_ends = np.cumsum(np.bincount(columns, minlength=features))
    occurrences = [
        np.unique(row_ids, return_counts=True)
        for row_ids in np.split(rows_by_column, column_ends)
    ]
    level_cdf = np.cumsum(np.bincount(levels))[:-1] / len(levels)
    thresholds = np.r_[-np.inf, np.log(level_cdf / (1 - level_cdf)), np.inf]
    weights = np.zeros(features)
    scores = np.zeros(len(levels))

    def loss_derivatives(examples: np.ndarray | slice) -> tuple[np.ndarray, np.ndarray]:
        cdf_lower, cdf_upper = (
            sigmoid(thresholds[levels[examples] + n] - scores[examples]) for n in (0, 1)
        )
        return 1 - cdf_upper - cdf_lower, cdf_upper * (1 - cdf_upper) + cdf_lower * (
            1 - cdf_lower
        )

    for _ in range(_MAX_ITERATIONS):
        gradients = np.bincount(
            columns, loss_derivatives(slice(None))[0][rows], features
        )
        steps = [0.0]
        for feature in np.flatnonzero((weights > 0) | (gradients + penalty < 0)):
            examples, counts = occurrences[feature]
            score_gradients, score_hessians = loss_derivatives(examples)
            gradient = score_gradients @ counts + penalty
            hessian = score_hessians @ counts**2
            max_step = 1 / counts.max()
            steps.append(
                _newton_step(
                    gradient, hessian, min(weights[feature], max_step), max_step
                )
            )
            weights[feature] += steps[-1]
            scores[examples] += steps[-1] * counts
        for level in range(1, len(thresholds) - 1):
            steps.append(_threshold_step(thresholds, level, levels, scores))
            thresholds[level] += steps[-1]
        if np.abs(steps).max() < _TOLERANCE:
            break
    return weights, thresholds[1:-1]


def _threshold_step(
    thresholds: np.ndarray, level: int, levels: np.ndarray, scores: np.ndarray
) -> float:
    """Return the Newton step for the threshold between `level - 1` and `level`."""
    cdf_below, cdf_above = (
        sigmoid(thresholds[level] - scores[levels == k]) for k in (level - 1, level)
    )
    gaps = np.diff(thresholds[level - 1 : level + 2])
    # A level's probability has the factor 1 - exp(-gap), a barrier that keeps its thresholds apart.
    odds = np.exp(-gaps) / -np.expm1(-gaps)
    barrier = odds * [len(cdf_below), len(cdf_above)]
    gradient = cdf_above.sum() - (1 - cdf_below).sum() - barrier[0] + barrier[1]
    hessian = (
        cdf_below @ (1 - cdf_below) + cdf_above @ (1 - cdf_above) + barrier @ (1 + odds)
    )
    return _newton_step(gradient, hessian, gaps[0] / 3, gaps[1] / 3)


def _newton_step(
    gradient: float, hessian: float, max_decrease: float, max_increase: float
) -> float:
    """Return a Newton step clipped to the given limits and to a magnitude of 1.

    Within a step of 1, the curvature of a logistic loss changes too little to overshoot.
    """
    return float(
        np.clip(
            -gradient / (hessian + 1e-12), -min(max_decrease, 1), min(max_increase, 1)
        )
    )
