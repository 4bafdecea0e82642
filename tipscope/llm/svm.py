"""Support vector machine training on Nystrom features, with Platt scaling for probability calibration."""

from collections.abc import Callable

import numpy as np

_TOLERANCE = 1e-9
# Components with near-zero eigenvalues are dropped because they would only amplify rounding error.
_MIN_EIGENVALUE = 1e-6

# Maps a linear model's outputs to the per-row loss and its first and second derivatives.
Loss = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]


def nystrom_map(gram: np.ndarray) -> np.ndarray:
    """Return the matrix that maps landmark kernel values to features whose inner products approximate the kernel."""
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    keep_mask = eigenvalues > _MIN_EIGENVALUE
    return eigenvectors[:, keep_mask] / np.sqrt(eigenvalues[keep_mask])


def fit_svm(
    features: np.ndarray, is_positive: np.ndarray, cost: float
) -> tuple[np.ndarray, float]:
    """Fit a linear SVM with squared hinge loss in the primal, and return its weights and bias."""
    signs = np.where(is_positive, 1.0, -1.0)

    def squared_hinge(outputs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        slack = np.maximum(1 - signs * outputs, 0)
        return cost * slack**2, -2 * cost * signs * slack, 2 * cost * (slack > 0)

    return _minimize_newton(features, squared_hinge, ridge=1.0)


def fit_platt_scaling(
    margins: np.ndarray, is_positive: np.ndarray, weights: np.ndarray
) -> tuple[float, float]:
    """Fit the slope and intercept of the log odds, using Platt's smoothed targets to keep them finite."""
    targets = np.where(
        is_positive, 1 - 1 / (is_positive.sum() + 2), 1 / ((~is_positive).sum() + 2)
    )

    def cross_entropy(outputs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        probs = sigmoid(outputs)
        losses = np.logaddexp(0, outputs) - targets * outputs
        return (
            weights * losses,
            weights * (probs - targets),
            weights * probs * (1 - probs),
        )

    (slope,), intercept = _minimize_newton(margins[:, None], cross_entropy, ridge=1e-6)
    return float(slope), intercept


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return np.exp(-np.logaddexp(0, -log_odds))


def _minimize_newton(
    features: np.ndarray, loss: Loss, ridge: float
) -> tuple[np.ndarray, float]:
    """Minimize a convex loss plus an L2 penalty (excluding the bias) using Newton's method.

    A backtracking line search halves each step until the objective does not increase, which ensures convergence.
    """
    design = np.column_stack([features, np.ones(len(features))])
    penalties = np.append(np.full(features.shape[1], ridge), _TOLERANCE)

    def objective(coefs: np.ndarray) -> float:
        return loss(design @ coefs)[0].sum() + penalties @ coefs**2 / 2

    coefs = np.zeros(design.shape[1])
    while True:
        _, gradients, curvatures = loss(design @ coefs)
        weighted_design = (
            design[curvatures > 0] * np.sqrt(curvatures[curvatures > 0])[:, None]
        )
        step = np.linalg.solve(
            weighted_design.T @ weighted_design + np.diag(penalties),
            design.T @ gradients + penalties * coefs,
        )
        prev_objective = objective(coefs)
        while objective(coefs - step) > prev_objective:
            step /= 2
        coefs -= step
        if prev_objective - objective(coefs) <= _TOLERANCE * (1 + prev_objective):
            return coefs[:-1], float(coefs[-1])
