"""Logistic regression using Newton's method on a small dense matrix, for fitting and calibrating classifiers."""

import numpy as np

MAX_ITERATIONS = 50


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2


def fit_logistic(
    features: np.ndarray, targets: np.ndarray, penalty: float
) -> tuple[np.ndarray, float]:
    """Return the weights and intercept that minimize log loss plus the L2 term ``penalty / 2 * ||weights||^2``."""
    design_matrix = np.column_stack([features, np.ones(len(features))])
    penalties = np.append(np.full(design_matrix.shape[1] - 1, penalty), 1e-3)

    def compute_loss(weights: np.ndarray) -> float:
        margins = design_matrix @ weights
        return (
            np.logaddexp(0, margins).sum()
            - targets @ margins
            + penalties @ weights**2 / 2
        )

    weights = np.zeros(design_matrix.shape[1])
    for _ in range(MAX_ITERATIONS):
        probabilities = sigmoid(design_matrix @ weights)
        gradient = design_matrix.T @ (probabilities - targets) + penalties * weights
        weighted_design = (
            design_matrix * np.sqrt(probabilities * (1 - probabilities))[:, None]
        )
        step = np.linalg.solve(
            weighted_design.T @ weighted_design + np.diag(penalties), gradient
        )
        if gradient @ step < 1e-6:
            break
        current_loss = compute_loss(weights)
        while compute_loss(weights - step) > current_loss:
            step /= 2
        weights = weights - step
    return weights[:-1], float(weights[-1])


def fit_calibration(
    margins: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit Platt scaling on one or more columns of held-out margins.

    Label smoothing keeps the weights finite when the classes are perfectly separable.
    """
    num_positives = labels.sum()
    targets = np.where(
        labels,
        (num_positives + 1) / (num_positives + 2),
        1 / (len(labels) - num_positives + 2),
    )
    return fit_logistic(margins, targets, penalty=0.1)
