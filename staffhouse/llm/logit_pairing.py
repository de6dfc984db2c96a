"""Sparse, non-negative logistic regression with a penalty on the logit differences within pairs of inputs."""

import numpy as np
import pyarrow as pa

from staffhouse.llm.arrays import lengths_to_offsets, offsets_to_row_indices

# L2 regularisation strength, relative to the log loss of one example.
_RIDGE_PENALTY = 0.05
_MAX_TOXIC_CLASS_WEIGHT = 4
_MAX_ITERATIONS = 100_000
_TOLERANCE = 1e-3


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


class _SparseBinaryMatrix:
    """A sparse binary matrix built from a column of feature index lists."""

    def __init__(self, column: pa.ChunkedArray, n_features: int):
        lists = column.combine_chunks()
        self.rows = offsets_to_row_indices(
            lengths_to_offsets(lists.value_lengths().to_numpy())
        )
        self.features = lists.flatten().to_numpy()
        self.shape = len(lists), n_features

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, weights[self.features], self.shape[0])

    def transposed_times(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.features, values[self.rows], self.shape[1])


def fit_paired_logistic(
    examples: pa.Table,
    changes: pa.Table,
    l1_penalties: np.ndarray,
    pairing_strength: float,
) -> tuple[np.ndarray, float]:
    """Fit weights and a bias to `examples` (toxic, features), penalising logit gaps on `changes` (removed, added, count).

    Each feature has its own L1 penalty. Rare toxic examples are upweighted to at most a third of the total weight, and
    the bias has a prior of 1.5 pseudo-examples, a third of them toxic. Uses accelerated projected gradient descent
    with restarts, and raises `ArithmeticError` if it does not converge.
    """
    n_features = len(l1_penalties)
    inputs = _SparseBinaryMatrix(examples["features"], n_features)
    labels = examples["toxic"].to_numpy().astype(float)
    removed = _SparseBinaryMatrix(changes["removed"], n_features)
    added = _SparseBinaryMatrix(changes["added"], n_features)
    sample_weights = 1 + labels * (
        np.clip((1 - labels).sum() / (2 * labels.sum() + 1), 1, _MAX_TOXIC_CLASS_WEIGHT)
        - 1
    )
    pair_counts = changes["count"].to_numpy()
    pair_weights = (
        pairing_strength * len(labels) * pair_counts / max(pair_counts.sum(), 1)
    )

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, bias = params[:-1], params[-1]
        logits = inputs.times(weights) + bias
        logit_gaps = added.times(weights) - removed.times(weights)
        loss = (
            sample_weights @ (np.logaddexp(0, logits) - labels * logits)
            + 1.5 * np.logaddexp(0, bias)
            - 0.5 * bias
        )
        loss += (
            pair_weights @ logit_gaps**2
            + (l1_penalties + _RIDGE_PENALTY * weights) @ weights
        )
        errors = sample_weights * (sigmoid(logits) - labels)
        gap_grads = 2 * pair_weights * logit_gaps
        weight_grads = (
            inputs.transposed_times(errors)
            + added.transposed_times(gap_grads)
            - removed.transposed_times(gap_grads)
        )
        return loss, np.append(
            weight_grads + l1_penalties + 2 * _RIDGE_PENALTY * weights,
            errors.sum() + 1.5 * sigmoid(bias) - 0.5,
        )

    def estimate_curvature(params: np.ndarray) -> np.ndarray:
        probabilities = sigmoid(inputs.times(params[:-1]) + params[-1])
        variances = sample_weights * probabilities * (1 - probabilities)
        pair_curvature = 2 * (
            added.transposed_times(pair_weights)
            + removed.transposed_times(pair_weights)
        )
        return (
            np.append(
                inputs.transposed_times(variances) + pair_curvature, variances.sum()
            )
            + 0.5
        )

    lower_bounds = np.append(np.zeros(n_features), -np.inf)
    params = lookahead = np.zeros(n_features + 1)
    curvature = estimate_curvature(params)
    lipschitz = 1.0
    momentum_steps = 0
    for iteration in range(_MAX_ITERATIONS):
        loss, gradient = loss_and_gradient(lookahead)
        while True:
            step = (
                np.maximum(lookahead - gradient / (lipschitz * curvature), lower_bounds)
                - lookahead
            )
            loss_bound = loss + gradient @ step + lipschitz / 2 * curvature @ step**2
            if loss_and_gradient(lookahead + step)[0] <= loss_bound + 1e-9:
                break
            lipschitz *= 2
        next_params = lookahead + step
        if np.abs(lipschitz * curvature * step).max() < _TOLERANCE:
            return next_params[:-1], float(next_params[-1])
        momentum_steps += 1
        if (curvature * step) @ (
            next_params - params
        ) < 0 or iteration.bit_count() == 1:
            curvature = estimate_curvature(next_params)
            lipschitz = max(lipschitz / 4, 1)
            momentum_steps = 0
        params, lookahead = next_params, next_params + momentum_steps / (
            momentum_steps + 3
        ) * (next_params - params)
    raise ArithmeticError(
        f"The classifier did not converge in {_MAX_ITERATIONS} steps."
    )
