"""Logistic regression on a bounded sample."""

from __future__ import annotations

import numpy as np

_MAX_STEPS = 200
_TOLERANCE = 1e-12


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflowing on extreme values."""
    return 0.5 * (1 + np.tanh(0.5 * log_odds))


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, penalty: float
) -> np.ndarray:
    """Minimise mean log loss plus `penalty` / 2 times the squared L2 norm, by Newton's method."""

    def compute_loss(weights: np.ndarray) -> float:
        log_odds = features @ weights
        log_loss = np.mean(np.logaddexp(0, log_odds) - labels * log_odds)
        return log_loss + penalty / 2 * weights @ weights

    num_samples, num_features = features.shape
    weights = np.zeros(num_features)
    for _ in range(_MAX_STEPS):
        probs = sigmoid(features @ weights)
        gradient = features.T @ (probs - labels) / num_samples + penalty * weights
        hessian = (features.T * (probs * (1 - probs))) @ features / num_samples
        step = np.linalg.solve(hessian + penalty * np.eye(num_features), gradient)
        if gradient @ step < _TOLERANCE:
            return weights
        while compute_loss(weights - step) > compute_loss(weights):
            step /= 2
        weights = weights - step
    raise ArithmeticError(f"logistic regression did not converge in {_MAX_STEPS} steps")
