"""Elastic-net logistic regression on a sample that fits in memory."""

import numpy as np

_MAX_NEWTON_STEPS = 25
_MAX_SWEEPS = 100
_TOLERANCE = 1e-4


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, l1: float = 0.0, l2: float = 0.01
) -> tuple[float, np.ndarray]:
    """Return the intercept and weights that minimise the summed log loss plus `l1 * |w| + l2 * w**2 / 2`.

    Each Newton step solves its quadratic approximation by coordinate descent, which can set weights exactly to zero.
    The intercept has its own small L2 penalty, so it is finite for single-class labels and zero for empty input.
    """
    design = np.column_stack(
        [np.ones(len(features), np.float32), features.astype(np.float32)]
    )
    lasso = np.append(0, np.full(features.shape[1], l1))
    ridge = np.append(0.01, np.full(features.shape[1], l2))

    def objective(weights):
        margins = (design @ weights.astype(np.float32)).astype(float)
        return (
            (np.logaddexp(0, margins) - labels * margins).sum()
            + lasso @ abs(weights)
            + ridge @ weights**2 / 2
        )

    weights = np.zeros(design.shape[1])
    for _ in range(_MAX_NEWTON_STEPS):
        probs = sigmoid(design @ weights.astype(np.float32))
        hessian = design.T @ (design * (probs * (1 - probs))[:, None]) + np.diag(ridge)
        gradient = design.T @ (probs - labels.astype(np.float32)) + ridge * weights
        step = _coordinate_descent(weights, gradient, hessian, lasso) - weights
        current_loss = objective(weights)
        while abs(step).max() > _TOLERANCE and objective(weights + step) > current_loss:
            step /= 2
        if abs(step).max() <= _TOLERANCE:
            break
        weights += step
    return float(weights[0]), weights[1:]


def _coordinate_descent(
    start: np.ndarray, gradient: np.ndarray, hessian: np.ndarray, lasso: np.ndarray
) -> np.ndarray:
    weights, gradient = start.copy(), gradient.copy()
    for _ in range(_MAX_SWEEPS):
        max_delta = 0.0
        for j in np.flatnonzero((weights != 0) | (abs(gradient) > lasso)):
            rho = hessian[j, j] * weights[j] - gradient[j]
            delta = (
                np.copysign(max(abs(rho) - lasso[j], 0), rho) / hessian[j, j]
                - weights[j]
            )
            weights[j] += delta
            gradient += delta * hessian[j]
            max_delta = max(max_delta, abs(delta))
        if max_delta < _TOLERANCE:
            break
    return weights
