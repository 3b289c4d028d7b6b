"""Linear classifiers fitted with Newton's method on an in-memory training set."""

from collections.abc import Callable

import numpy as np

Loss = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]
_MAX_STEPS = 50
_TOLERANCE = 1e-5
_BIAS_PENALTY = 1e-3


def squared_hinge(margins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the squared hinge (SVM) loss and its first and second derivatives."""
    slack = np.maximum(1 - margins, 0)
    return slack**2, -2 * slack, 2.0 * (slack > 0)


def log_loss(margins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the logistic loss and its first and second derivatives."""
    errors = sigmoid(-margins)
    return np.logaddexp(0, -margins), -errors, errors * (1 - errors)


def sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def fit_linear(
    features: np.ndarray, labels: np.ndarray, sample_weights: np.ndarray, loss: Loss
) -> tuple[np.ndarray, float]:
    """Return the weights and bias that minimise the L2-regularised, sample-weighted loss. Labels are -1 or +1."""
    signed_features = np.column_stack(
        [features, np.ones(len(features), features.dtype)]
    )
    signed_features *= labels[:, None]
    penalties = np.append(np.ones(features.shape[1]), _BIAS_PENALTY)

    def objective(coef: np.ndarray) -> float:
        return (
            penalties @ coef**2 / 2
            + sample_weights
            @ loss(signed_features @ coef.astype(signed_features.dtype))[0]
        )

    coef = np.zeros(len(penalties))
    for _ in range(_MAX_STEPS):
        _, loss_grad, loss_hess = loss(
            signed_features @ coef.astype(signed_features.dtype)
        )
        gradient = (
            penalties * coef
            + (sample_weights * loss_grad).astype(signed_features.dtype)
            @ signed_features
        )
        active = signed_features[loss_hess > 0]
        active *= np.sqrt(sample_weights * loss_hess)[loss_hess > 0, None]
        step = np.linalg.solve(np.diag(penalties) + active.T @ active, gradient)
        current_objective = objective(coef)
        if gradient @ step <= _TOLERANCE * current_objective:
            break
        while objective(coef - step) > current_objective:
            step /= 2
        coef -= step
    return coef[:-1], float(coef[-1])
