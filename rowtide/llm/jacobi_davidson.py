"""Matrix-free eigensolver for the largest eigenpairs of a positive semi-definite operator.

Implements block Jacobi-Davidson (Sleijpen and van der Vorst, 1996). Rayleigh-Ritz extracts the best approximations
from a small search space. Ritz pairs whose residuals have converged to double precision are locked. For the rest,
a few MINRES iterations (Paige and Saunders, 1975) on the projected correction equation give new search directions.

Applying the operator may require a full table scan, so all vectors in a block are multiplied at once. Memory use
is limited to arrays of the dimension times a few blocks.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from rowtide.errors import RowtideError

# Applies the operator to each column of a matrix.
LinearOperator = Callable[[np.ndarray], np.ndarray]

_EPSILON = np.finfo(np.float64).eps
# Once the search space reaches this many blocks, restart with the leading half of its Ritz vectors.
_SEARCH_BLOCKS = 8
# Early approximations are too poor to justify an exact correction, so inner iterations ramp up to this limit.
_MAX_INNER_STEPS = 12
_MAX_EXPANSIONS = 500


class Eigenpairs(NamedTuple):
    """Eigenvalues in descending order, their unit eigenvectors as columns, and their residual norms."""

    values: np.ndarray
    vectors: np.ndarray
    residuals: np.ndarray


def precision(dimension: int) -> float:
    """Return the residual tolerance that allows for rounding error, relative to the largest eigenvalue."""
    return 16 * _EPSILON * np.sqrt(dimension)


def largest_eigenpairs(
    operator: LinearOperator, dimension: int, k: int, seed: int = 0
) -> Eigenpairs:
    """Compute the `k` largest eigenpairs, capped at `dimension`. Eigenvalues are counted with multiplicity."""
    k = min(k, dimension)
    rng = np.random.default_rng(seed)
    # Track twice as many pairs as requested so the last ones do not stall on clustered eigenvalues.
    block_size = min(2 * k, dimension)
    locked = locked_images = basis = images = np.empty((dimension, 0))
    directions = rng.standard_normal((dimension, block_size))
    max_eigenvalue = 0.0

    for iteration in range(_MAX_EXPANSIONS):
        new_basis = _orthonormal_extension(np.hstack([locked, basis]), directions)
        values, basis, images = _rayleigh_ritz(
            np.hstack([basis, new_basis]), np.hstack([images, operator(new_basis)])
        )
        residuals = _project_out(locked, images - basis * values)
        max_eigenvalue = max(max_eigenvalue, values[0])

        has_converged = (
            np.linalg.norm(residuals, axis=0) <= precision(dimension) * max_eigenvalue
        )
        n_to_lock = min(int(np.cumprod(has_converged).sum()), k - locked.shape[1])
        locked = np.hstack([locked, basis[:, :n_to_lock]])
        locked_images = np.hstack([locked_images, images[:, :n_to_lock]])
        if locked.shape[1] == k:
            values, vectors, images = _rayleigh_ritz(locked, locked_images)
            return Eigenpairs(
                values, vectors, np.linalg.norm(images - vectors * values, axis=0)
            )

        active = np.flatnonzero(~has_converged)[:block_size]
        inner_steps = min(iteration + 2, _MAX_INNER_STEPS)
        deflation_basis = np.hstack([locked, basis[:, n_to_lock : active[-1] + 1]])
        directions = _solve_correction_equations(
            operator, deflation_basis, values[active], residuals[:, active], inner_steps
        )
        retained = slice(
            n_to_lock,
            (
                n_to_lock + _SEARCH_BLOCKS // 2 * block_size
                if len(values) >= _SEARCH_BLOCKS * block_size
                else None
            ),
        )
        basis = basis[:, retained]
        images = images[:, retained]
    raise RowtideError(
        f"only {locked.shape[1]} of {k} eigenpairs converged in {_MAX_EXPANSIONS} expansions"
    )


def minres(operator: LinearOperator, rhs: np.ndarray, max_steps: int) -> np.ndarray:
    """Solve A x = b for each column b of `rhs`, minimising the residual over at most `max_steps` iterations.

    A is symmetric, may be indefinite, and may differ by column. Lanczos tridiagonalises it and Givens rotations
    maintain a triangular factor, so only the last two Lanczos vectors and search directions are stored.
    """
    signed_residual = np.linalg.norm(rhs, axis=0)
    vector = _safe_divide(rhs, signed_residual)
    solution = prev_vector = direction = prev_direction = np.zeros_like(rhs)
    beta = sine = prev_sine = np.zeros_like(signed_residual)
    cosine = prev_cosine = np.ones_like(signed_residual)
    for _ in range(max_steps):
        image = operator(vector)
        alpha = np.sum(vector * image, axis=0)
        next_vector = image - alpha * vector - beta * prev_vector
        next_beta = np.linalg.norm(next_vector, axis=0)
        # Lanczos breakdown: if the image is already in the Krylov subspace, only rounding noise remains, so stop that column.
        next_beta[next_beta <= np.sqrt(_EPSILON) * np.linalg.norm(image, axis=0)] = 0

        unrotated_pivot = cosine * alpha - prev_cosine * sine * beta
        pivot = np.hypot(unrotated_pivot, next_beta)
        superdiagonal = sine * alpha + prev_cosine * cosine * beta
        prev_terms = superdiagonal * direction + prev_sine * beta * prev_direction
        prev_direction = direction
        direction = _safe_divide(vector - prev_terms, pivot)
        prev_cosine = cosine
        cosine = _safe_divide(unrotated_pivot, pivot)
        prev_sine = sine
        sine = _safe_divide(next_beta, pivot)
        solution = solution + cosine * signed_residual * direction
        signed_residual = -sine * signed_residual
        prev_vector = vector
        vector = _safe_divide(next_vector, next_beta)
        beta = next_beta
        if not next_beta.any():
            break
    return solution


def _solve_correction_equations(
    operator: LinearOperator,
    deflation_basis: np.ndarray,
    values: np.ndarray,
    residuals: np.ndarray,
    max_steps: int,
) -> np.ndarray:
    """Approximately solve P (A - value) P t = -residual for each Ritz pair, where P projects out `deflation_basis`."""
    rhs = -_project_out(deflation_basis, residuals)
    return minres(
        lambda vectors: _project_out(
            deflation_basis, operator(vectors) - vectors * values
        ),
        rhs,
        max_steps,
    )


def _rayleigh_ritz(
    basis: np.ndarray, images: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the Ritz values in descending order, the Ritz vectors, and their images under the operator."""
    projected = basis.T @ images
    values, rotation = np.linalg.eigh((projected + projected.T) / 2)
    return values[::-1], basis @ rotation[:, ::-1], images @ rotation[:, ::-1]


def _orthonormal_extension(basis: np.ndarray, directions: np.ndarray) -> np.ndarray:
    """Orthonormalise `directions` against `basis`. A linearly dependent direction is replaced by an arbitrary new one."""
    return np.linalg.qr(np.hstack([basis, directions])).Q[:, basis.shape[1] :]


def _project_out(basis: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    return vectors - basis @ (basis.T @ vectors)


def _safe_divide(values: np.ndarray, divisors: np.ndarray) -> np.ndarray:
    """Divide element-wise, returning 0 where the divisor is 0."""
    return np.divide(values, divisors, out=np.zeros_like(values), where=divisors != 0)
