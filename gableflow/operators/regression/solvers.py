"""Solvers that compute regression coefficients from the moments aggregated by Spark.

Every solver works on standardised features, leaves the intercept unpenalised, gives constant features a
weight of zero and returns coefficients on the original feature scale.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from gableflow.operators.regression.moments import Moments

# Eigenvalues of the correlation matrix below this relative tolerance are rounding noise from exact collinearity.
_NOISE_TOLERANCE = 1e-13
_TIE_TOLERANCE = 1e-10
_SOLVED_EXACTLY = 1024
_RESIDUAL_TOLERANCE = 1e-10
_CORRECTION_TOLERANCE = 1e-3


@dataclass(frozen=True)
class Weights:
    """An intercept and one coefficient per position of a feature space."""

    intercept: float
    coefficients: np.ndarray

    def mean_error(self, rows: Moments) -> float | None:
        """Return the mean residual (label minus prediction) over the summarised rows."""
        return (
            float(rows.mean[-1] - self.intercept - rows.mean[:-1] @ self.coefficients)
            if rows.count
            else None
        )

    def rmse(self, rows: Moments) -> float | None:
        """Return the root mean squared error over the summarised rows."""
        if not rows.count:
            return None
        residual_weights = np.append(-self.coefficients, 1.0)
        variance = residual_weights @ (rows.scatter @ residual_weights) / rows.count
        rounding_error = (
            np.finfo(float).eps * (np.abs(residual_weights) @ rows.deviation) ** 2
        )
        return math.sqrt(
            (variance if variance > rounding_error else 0.0)
            + self.mean_error(rows) ** 2
        )


class _StandardisedProblem:
    """Standardised normal equations: correlations of the non-constant features and their covariances with the label."""

    def __init__(self, rows: Moments, positions: Sequence[int] | None = None):
        feature_std = rows.deviation[:-1]
        selected = (
            np.arange(len(feature_std))
            if positions is None
            else np.asarray(positions, dtype=int)
        )
        self._rows = rows
        self._positions = selected[feature_std[selected] > 0]
        self._scale = feature_std[self._positions]
        label_scatter = rows.scatter @ np.append(np.zeros(len(feature_std)), 1.0)
        self.target = label_scatter[self._positions] / rows.count / self._scale

    @cached_property
    def correlations(self) -> np.ndarray:
        return self.block(np.arange(len(self.target)))

    def block(self, indices: np.ndarray) -> np.ndarray:
        positions = self._positions[indices]
        scale = self._scale[indices]
        return (
            self._rows.scatter[np.ix_(positions, positions)]
            / self._rows.count
            / np.outer(scale, scale)
        )

    def multiply(self, vector: np.ndarray) -> np.ndarray:
        """Compute `correlations @ vector` without materialising the matrix."""
        product = self._rows.scatter @ np.append(self.weights(vector).coefficients, 0.0)
        return product[self._positions] / self._rows.count / self._scale

    def precise_residual(self, solution: np.ndarray) -> np.ndarray:
        """Compute `target - correlations @ solution`, in extended precision if the moments are in memory."""
        product = self._rows.scatter @ np.append(
            -self.weights(solution).coefficients, 1.0
        ).astype(np.longdouble)
        return product[self._positions].astype(float) / self._rows.count / self._scale

    def most_varying(self, count: int) -> np.ndarray:
        """Return the indices of the `count` features with the highest variance.

        These are typically the numeric features and the most frequent levels, which account for nearly all collinearity.
        """
        return np.argsort(-self._scale, kind="stable")[:count]

    def weights(self, solution: np.ndarray) -> Weights:
        coefficients = np.zeros(len(self._rows.mean) - 1)
        coefficients[self._positions] = solution / self._scale
        return Weights(
            float(self._rows.mean[-1] - self._rows.mean[:-1] @ coefficients),
            coefficients,
        )


def least_squares(
    rows: Moments, positions: Sequence[int] | None = None
) -> Weights | None:
    """Return the minimum-norm least-squares fit on the features at `positions`, or None if there are no rows."""
    if not rows.count:
        return None
    problem = _StandardisedProblem(rows, positions)
    eigvals, eigvecs = np.linalg.eigh(problem.correlations)
    nonzero = eigvals > _NOISE_TOLERANCE * eigvals.max(initial=0)
    return problem.weights(
        eigvecs[:, nonzero] @ (problem.target @ eigvecs[:, nonzero] / eigvals[nonzero])
    )


def ridge(
    rows: Moments, penalty: float, positions: Sequence[int] | None = None
) -> Weights | None:
    """Minimise the mean squared error + penalty / sd(label) * sum((coefficient * sd(feature))^2).

    This matches the objective of MLlib's `regParam`. Returns None if the label has zero variance.
    """
    label_std = rows.deviation[-1]
    if not label_std:
        return None
    problem = _StandardisedProblem(rows, positions)
    shrinkage = penalty / label_std * np.eye(len(problem.target))
    return problem.weights(
        np.linalg.solve(problem.correlations + shrinkage, problem.target)
    )


def solve_conjugate_gradient(
    rows: Moments,
    penalty: float,
    positions: Sequence[int] | None = None,
    max_iterations: int = 100_000,
) -> Weights | None:
    """Minimise the `ridge` objective, or least squares if `penalty` is zero, using matrix-vector products.

    Runs conjugate gradient, preconditioned by a direct solve for the highest-variance features, until the normal
    equations hold to roughly machine precision. Raises ArithmeticError rather than returning an unconverged model.
    """
    if not rows.count or (penalty and not rows.deviation[-1]):
        return None
    problem = _StandardisedProblem(rows, positions)
    shrinkage = penalty / rows.deviation[-1] if penalty else 0.0
    top_features = problem.most_varying(_SOLVED_EXACTLY)
    eigvals, eigvecs = np.linalg.eigh(problem.block(top_features))
    # Without a penalty, exact collinearity gives near-zero eigenvalues. Inverting them would amplify rounding noise.
    eigvals = np.where(
        eigvals + shrinkage > _NOISE_TOLERANCE * eigvals.max(initial=0),
        eigvals + shrinkage,
        1.0,
    )

    def solve(residual: np.ndarray, tolerance: float) -> np.ndarray:
        threshold = tolerance * np.linalg.norm(residual)
        solution = np.zeros(len(residual))
        direction = 0.0
        rho = 1.0
        for _ in range(max_iterations):
            if np.linalg.norm(residual) <= threshold:
                break
            preconditioned = residual.copy()
            preconditioned[top_features] = eigvecs @ (
                residual[top_features] @ eigvecs / eigvals
            )
            prev_rho, rho = rho, residual @ preconditioned
            direction = preconditioned + rho / prev_rho * direction
            matvec = problem.multiply(direction) + shrinkage * direction
            step_size = rho / (direction @ matvec)
            solution = solution + step_size * direction
            residual = residual - step_size * matvec
        return solution

    solution = solve(
        problem.target, np.finfo(float).eps if penalty else _NOISE_TOLERANCE
    )
    if penalty:
        # Apply iterative refinement: along collinear directions, rounding error grows with the inverse of the penalty.
        solution += solve(
            problem.precise_residual(solution) - shrinkage * solution,
            _CORRECTION_TOLERANCE,
        )
    # The running residual accumulates rounding error, so recompute it for the convergence check.
    error = np.linalg.norm(
        problem.target - problem.multiply(solution) - shrinkage * solution
    )
    if not error <= _RESIDUAL_TOLERANCE * np.linalg.norm(problem.target):
        raise ArithmeticError(
            f"the fit did not converge: its equations are still off by {error:.3g}"
        )
    return problem.weights(solution)


def lasso(rows: Moments, penalty: float) -> Weights | None:
    """Minimise half the mean squared error + penalty * sum(|coefficient| * sd(feature)).

    Uses an active-set method, which reaches the exact minimum even when nearly collinear features would make
    gradient methods converge slowly. Returns None if there are no rows.
    """
    if not rows.count:
        return None
    problem = _StandardisedProblem(rows)
    solution = np.zeros(len(problem.target))
    signs = np.zeros(len(problem.target))
    threshold = penalty + _TIE_TOLERANCE * np.abs(problem.target).max(initial=0)
    while True:
        neg_gradient = np.where(
            signs == 0, problem.target - problem.correlations @ solution, 0
        )
        if np.abs(neg_gradient).max(initial=0) <= threshold:
            return problem.weights(solution)
        entering_index = np.abs(neg_gradient).argmax()
        signs[entering_index] = np.sign(neg_gradient[entering_index])
        _solve_with_fixed_signs(problem, penalty, solution, signs)


def _solve_with_fixed_signs(
    problem: _StandardisedProblem,
    penalty: float,
    solution: np.ndarray,
    signs: np.ndarray,
) -> None:
    """Optimise `solution` in place for the given signs, dropping coefficients that reach zero from the active set."""
    while True:
        active = np.flatnonzero(signs)
        system = problem.correlations[
            np.ix_(active, active)
        ] + _NOISE_TOLERANCE * np.eye(len(active))
        candidate = np.linalg.solve(
            system, problem.target[active] - penalty * signs[active]
        )
        crosses_zero = candidate * signs[active] < 0
        if not crosses_zero.any():
            solution[active] = candidate
            return
        current = solution[active]
        step_sizes = current[crosses_zero] / (
            current[crosses_zero] - candidate[crosses_zero]
        )
        solution[active] = current + step_sizes.min() * (candidate - current)
        leaving_index = active[crosses_zero][step_sizes.argmin()]
        solution[leaving_index] = signs[leaving_index] = 0


def iterate_conjugate_gradient(
    rows: Moments, max_iterations: int, tolerance: float
) -> Iterator[Weights]:
    """Yield the intercept-only model, then the model after each conjugate gradient step.

    Every step lowers the training error. Iteration stops when the gradient norm falls to `tolerance` times
    its initial value, when the error stops decreasing, or at `max_iterations`.
    """
    problem = _StandardisedProblem(rows)
    solution = np.zeros(len(problem.target))
    residual = direction = problem.target
    weights = problem.weights(solution)
    error = weights.rmse(rows)
    yield weights
    for _ in range(max_iterations):
        matvec = problem.multiply(direction)
        rho = residual @ residual
        curvature = direction @ matvec
        if rho <= tolerance**2 * (problem.target @ problem.target) or curvature <= 0:
            return
        solution = solution + rho / curvature * direction
        residual = residual - rho / curvature * matvec
        direction = residual + (residual @ residual) / rho * direction
        weights = problem.weights(solution)
        prev_error, error = error, weights.rmse(rows)
        if error >= prev_error:
            return
        yield weights


def iterate_forward_selection(
    rows: Moments, steps: int
) -> Iterator[tuple[int, Weights]]:
    """Greedily add the feature that lowers the error most, yielding its position and the refitted model each step.

    Ties within rounding error are broken by the lowest position.
    """
    selected = []
    remaining = list(range(len(rows.mean) - 1))
    while rows.count and remaining and len(selected) < steps:
        fits = {
            position: least_squares(rows, [*selected, position])
            for position in remaining
        }
        errors = {position: fit.rmse(rows) for position, fit in fits.items()}
        tie_threshold = min(errors.values()) * (1 + _TIE_TOLERANCE)
        best = next(
            position for position in remaining if errors[position] <= tie_threshold
        )
        selected.append(best)
        remaining.remove(best)
        yield best, fits[best]
