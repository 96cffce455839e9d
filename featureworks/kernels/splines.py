"""Spline interpolation for a single series in linear time."""

import numpy as np


def interpolate_spline(
    x: np.ndarray, y: np.ndarray, x_new: np.ndarray, degree: int
) -> np.ndarray:
    """Evaluate the spline through ``(x, y)`` at interior positions ``x_new``. Return NaN if ``x`` has too few points.

    Quadratic splines have knots midway between points; cubic splines have a second derivative that is linear
    between points. Both use not-a-knot boundary conditions: the two outermost segments at each end share a polynomial.
    """
    if degree not in (2, 3):
        raise ValueError("the degree must be 2 or 3")
    if len(x) <= degree:
        return np.full(len(x_new), np.nan)
    widths = np.diff(x).astype(float)
    curvature = _solve_curvatures(widths, np.diff(np.diff(y) / widths), degree)
    left = np.searchsorted(x, x_new, side="right").clip(1, len(x) - 1) - 1
    t = (x_new - x[left]) / widths[left]
    linear_term = y[left] + (y[left + 1] - y[left]) * t
    correction = curvature[left] * _curvature_basis(1 - t, degree) + curvature[
        left + 1
    ] * _curvature_basis(t, degree)
    return linear_term + correction * widths[left] ** 2


def _curvature_basis(t: np.ndarray, degree: int) -> np.ndarray:
    """Return the deviation from linear interpolation on ``[0, 1]`` for a unit second derivative at ``t = 1``."""
    if degree == 2:
        return np.maximum(t - 0.5, 0) ** 2 / 2 - t / 8
    return (t**3 - t) / 6


def _solve_curvatures(
    widths: np.ndarray, slope_changes: np.ndarray, degree: int
) -> np.ndarray:
    """Solve for the second derivative at each point by requiring a continuous first derivative."""
    diagonal_weight, scale = (3, 8) if degree == 2 else (2, 6)
    lower = widths[:-1].copy()
    upper = widths[1:].copy()
    diagonal = diagonal_weight * (lower + upper)

    # Extrapolate the second derivative to the endpoints: constant for a quadratic, linear for a cubic.
    left_ratio, right_ratio = (
        (0.0, 0.0) if degree == 2 else (widths[0] / widths[1], widths[-1] / widths[-2])
    )
    diagonal[0] += widths[0] * (1 + left_ratio)
    upper[0] -= widths[0] * left_ratio
    diagonal[-1] += widths[-1] * (1 + right_ratio)
    lower[-1] -= widths[-1] * right_ratio

    curvature = np.pad(
        _solve_tridiagonal(lower, diagonal, upper, scale * slope_changes),
        1,
        mode="edge",
    )
    curvature[0] += left_ratio * (curvature[1] - curvature[2])
    curvature[-1] += right_ratio * (curvature[-2] - curvature[-3])
    return curvature


def _solve_tridiagonal(*bands_and_rhs: np.ndarray) -> list[float]:
    lower, diagonal, upper, rhs = (values.tolist() for values in bands_and_rhs)
    for row in range(1, len(rhs)):
        factor = lower[row] / diagonal[row - 1]
        diagonal[row] -= factor * upper[row - 1]
        rhs[row] -= factor * rhs[row - 1]
    next_value = 0.0
    for row in reversed(range(len(rhs))):
        rhs[row] = next_value = (rhs[row] - upper[row] * next_value) / diagonal[row]
    return rhs
