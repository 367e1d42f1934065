"""Logistic regression on small datasets, used to calibrate raw scores into probabilities."""

import numpy as np

_MAX_STEPS = 100


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def fit_logistic(
    features: np.ndarray,
    targets: np.ndarray,
    prior: np.ndarray,
    l2_penalty: float = 0.1,
    counts: np.ndarray | float = 1.0,
) -> np.ndarray:
    """Fit weights by Newton's method so that ``sigmoid(features @ weights)`` predicts ``targets``.

    Targets lie between 0 and 1, and ``counts`` gives each row's sample weight. L2 regularization of
    strength ``l2_penalty`` shrinks the weights towards ``prior``, so they stay finite when the
    classes are separable and equal ``prior`` when there are no rows.
    """

    def loss(weights: np.ndarray) -> float:
        logits = features @ weights
        log_loss = np.sum(counts * (np.logaddexp(0, logits) - targets * logits))
        return log_loss + l2_penalty / 2 * np.sum((weights - prior) ** 2)

    weights = np.array(prior, float)
    for _ in range(_MAX_STEPS):
        probs = sigmoid(features @ weights)
        gradient = features.T @ (counts * (probs - targets)) + l2_penalty * (
            weights - prior
        )
        hessian = (features.T * counts * probs * (1 - probs)) @ features
        step = np.linalg.solve(hessian + l2_penalty * np.eye(len(weights)), gradient)
        while np.abs(step).max() > 1e-9 and loss(weights - step) > loss(weights):
            step /= 2
        if np.abs(step).max() <= 1e-9:
            break
        weights -= step
    return weights
