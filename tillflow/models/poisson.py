"""Poisson regression on data that Spark has already aggregated to a bounded number of groups."""

from __future__ import annotations

import warnings

import numpy as np


def fit_poisson_regression(
    design: np.ndarray,
    exposure: np.ndarray,
    sufficient_stats: np.ndarray,
    l2_penalty: float = 0.0,
    max_steps: int = 100,
) -> np.ndarray:
    """Fit ``count = exposure * exp(design @ coefficients)`` by maximum likelihood, using Newton's method.

    The first column of the ``design`` matrix is the intercept. ``sufficient_stats`` is ``design.T @ counts``, so the
    raw counts are not needed. ``l2_penalty`` applies to every coefficient except the intercept. Returns the
    coefficients, and emits a ``RuntimeWarning`` if the fit has not converged after ``max_steps``.
    """
    ridge = np.r_[0.0, np.full(design.shape[1] - 1, l2_penalty)]
    coefficients = np.zeros(design.shape[1])
    if sufficient_stats[0] > 0 and exposure.sum() > 0:
        coefficients[0] = np.log(sufficient_stats[0] / exposure.sum())
    for _ in range(max_steps):
        expected_counts = exposure * np.exp(design @ coefficients)
        gradient = sufficient_stats - design.T @ expected_counts - ridge * coefficients
        neg_hessian = design.T @ (design * expected_counts[:, None]) + np.diag(ridge)
        step = np.linalg.lstsq(neg_hessian, gradient, rcond=None)[0]
        step_norm = np.abs(step).max()
        coefficients += step / max(1.0, step_norm)
        if step_norm < 1e-10:
            return coefficients
    warnings.warn(
        f"The Poisson fit has not converged after {max_steps} steps",
        RuntimeWarning,
        stacklevel=2,
    )
    return coefficients
