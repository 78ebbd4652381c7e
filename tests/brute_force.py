"""Brute-force NumPy reference implementations used to verify the distributed estimators."""

import numpy as np


def collect_as_matrix(df, columns, key_col="row_id"):
    """Return the keys in ascending order and the columns as a matrix, with nulls converted to NaN."""
    pandas_df = df.select(key_col, *columns).orderBy(key_col).toArrow().to_pandas()
    return pandas_df[key_col].to_numpy(), pandas_df[list(columns)].to_numpy(dtype=float)


def squared_distances(point, donors):
    """Return the squared NaN-Euclidean distance to each donor, or infinity if no column is observed in both."""
    squared_diffs = (donors - point) ** 2
    n_shared = (~np.isnan(squared_diffs)).sum(axis=1)
    scaled_distances = (
        np.nansum(squared_diffs, axis=1) * donors.shape[1] / n_shared.clip(1)
    )
    return np.where(n_shared > 0, scaled_distances.round(7), np.inf)


def compute_knn_imputations(donors, points, k=5):
    """Map each missing (row, column) to its nearest donor indices and imputed value. Donors must be sorted by key."""
    imputations = {}
    for row in np.flatnonzero(np.isnan(points).any(axis=1)):
        distances = squared_distances(points[row], donors)
        ranked_indices = np.argsort(distances, kind="stable")[
            : np.isfinite(distances).sum()
        ]
        for col in np.flatnonzero(np.isnan(points[row])):
            values = donors[:, col]
            if not np.isnan(values).all():
                neighbors = ranked_indices[~np.isnan(values[ranked_indices])][:k]
                imputations[row, col] = neighbors, float(
                    values[neighbors].mean() if neighbors.size else np.nanmean(values)
                )
    return imputations


def filled(donors, points):
    imputed = points.copy()
    for cell, (_, value) in compute_knn_imputations(donors, points).items():
        imputed[cell] = value
    return imputed


def logistic_objective(features, labels, c, weights):
    """Return half the squared L2 norm plus c times the log loss. The first weight is the unpenalized intercept."""
    margins = weights[0] + features @ weights[1:]
    return (
        weights[1:] @ weights[1:] / 2
        + c * (np.logaddexp(0, margins) - labels * margins).sum()
    )


def solve_logistic_weights(features, labels, c):
    """Return the weights that minimize ``logistic_objective``, using Newton's method."""
    design_matrix = np.hstack([np.ones((len(features), 1)), features])
    penalty = np.diag([0.0] + [1.0] * features.shape[1])
    weights = np.zeros(design_matrix.shape[1])
    for _ in range(50):
        probabilities = 1 / (1 + np.exp(-design_matrix @ weights))
        hessian = (
            penalty
            + c
            * (design_matrix.T * probabilities * (1 - probabilities))
            @ design_matrix
        )
        weights -= np.linalg.solve(
            hessian, penalty @ weights + c * design_matrix.T @ (probabilities - labels)
        )
    return weights
