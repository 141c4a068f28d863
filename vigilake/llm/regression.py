"""Logistic regression on a small table of counts aggregated by Spark."""

import numpy as np

_NEWTON_STEPS = 100


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return np.exp(-np.logaddexp(0, -log_odds))


def fit_logistic(
    features: np.ndarray, positives: np.ndarray, totals: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Fit weights to grouped examples, with ``positives`` out of ``totals`` positive per group.

    A unit-variance Gaussian prior with mean ``prior`` keeps the weights finite when the classes
    are separable. With no examples, the result equals ``prior``.
    """

    def loss(weights: np.ndarray) -> float:
        log_odds = features @ weights
        neg_log_likelihood = totals @ np.logaddexp(0, log_odds) - positives @ log_odds
        return neg_log_likelihood + ((weights - prior) ** 2).sum() / 2

    weights = prior.astype(float)
    for _ in range(_NEWTON_STEPS):
        probs = sigmoid(features @ weights)
        gradient = features.T @ (totals * probs - positives) + weights - prior
        hessian = (features.T * totals * probs * (1 - probs)) @ features + np.eye(
            len(prior)
        )
        step = np.linalg.solve(hessian, gradient)
        while loss(weights - step) > loss(weights):
            step /= 2
        weights -= step
    return weights
