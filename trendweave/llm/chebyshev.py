"""Matrix-free solver for the leading eigenpairs of a covariance matrix, using Chebyshev-filtered subspace iteration.

See Zhou, Saad, Tiago and Chelikowsky, "Self-Consistent-Field Calculations Using Chebyshev-Filtered
Subspace Iteration" (2006). Each multiplication is a pass over the data, so the solver is designed to minimise them.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

Multiply = Callable[[np.ndarray], np.ndarray]

# Rounding error leaves residuals of nearly this fraction of the largest eigenvalue, even for small eigenvalues.
ROUNDING_TOLERANCE = 1e-14

# Maximum amplification of one direction relative to another. Beyond it, the weaker one loses too much precision.
_MAX_GROWTH = 1e12
_FIRST_DEGREE = 4
_MIN_PROGRESS = 4


@dataclass(frozen=True)
class SolverConfig:
    """Eigensolver settings.

    Attributes:
        guard: Number of guard vectors iterated in addition to the requested ones. More of them mean fewer passes.
        tolerance: A pair has converged once ``|V q - e q|`` is at most this fraction of e, plus rounding error.
        max_degree: Maximum filter degree, which limits the passes between Rayleigh-Ritz steps.
        max_passes: Pass limit after which an error is raised. Unconverged results are never returned.
    """

    guard: int = 24
    tolerance: float = 1e-13
    max_degree: int = 12
    max_passes: int = 1_000
    seed: int = 0


@dataclass(frozen=True)
class Eigenpairs:
    """Descending ``values``, unit ``vectors`` as columns, their ``residuals``, and the number of data ``passes``."""

    values: np.ndarray
    vectors: np.ndarray
    residuals: np.ndarray
    passes: int


def leading_eigenpairs(
    multiply: Multiply, size: int, num_pairs: int, config: SolverConfig = SolverConfig()
) -> Eigenpairs:
    """Repeat filtering, orthonormalisation and Rayleigh-Ritz steps until the top ``num_pairs`` eigenpairs converge."""
    rng = np.random.default_rng(config.seed)
    num_pairs = min(num_pairs, size)
    covariance = _LanczosProbe(multiply, rng.normal(size=size))
    block = rng.normal(size=(size, min(size, num_pairs + config.guard)))
    max_degree = min(_FIRST_DEGREE, config.max_degree)
    max_error = math.inf
    is_stalled = False
    while covariance.passes < config.max_passes:
        values, vectors, products = _rayleigh_ritz(covariance, np.linalg.qr(block).Q)
        residuals = np.linalg.norm(products - vectors * values, axis=0)
        tolerances = config.tolerance * np.abs(values) + ROUNDING_TOLERANCE * values[0]
        if (residuals <= tolerances)[:num_pairs].all():
            return Eigenpairs(
                values[:num_pairs],
                vectors[:, :num_pairs],
                residuals[:num_pairs],
                covariance.passes,
            )

        previous_error = max_error
        max_error = (residuals / tolerances)[:num_pairs].max()
        is_stalled = not is_stalled and max_error * _MIN_PROGRESS > previous_error
        num_locked = int(np.argmax(residuals > tolerances))
        centre, radius = _get_damping_interval(
            covariance.lower_bound(), values, num_pairs, is_stalled
        )
        max_growth_rate, min_growth_rate = np.arccosh(
            np.maximum(
                (values[[num_locked, num_pairs - 1]] - centre) / radius, 1 + 1e-9
            )
        )
        degree = min(
            max_degree,
            math.acosh(_MAX_GROWTH) // max_growth_rate,
            math.acosh(2 * max_error) // min_growth_rate + 1,
        )
        locked = vectors[:, :num_locked]
        active = vectors[:, num_locked:]
        filtered = _apply_chebyshev_filter(
            covariance,
            active,
            products[:, num_locked:],
            locked,
            centre,
            radius,
            int(degree),
        )
        block = np.hstack([locked, filtered])
        max_degree = config.max_degree
    raise ArithmeticError(
        f"The eigenvectors were not certified within {config.max_passes} passes"
    )


def _rayleigh_ritz(
    multiply: Multiply, basis: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the basis's Ritz values in descending order, its Ritz vectors, and the covariance times those vectors."""
    products = multiply(basis)
    projected = basis.T @ products
    values, rotation = np.linalg.eigh((projected + projected.T) / 2)
    return values[::-1], basis @ rotation[:, ::-1], products @ rotation[:, ::-1]


def _get_damping_interval(
    lower: float, values: np.ndarray, num_pairs: int, is_stalled: bool
) -> tuple[float, float]:
    """Return the centre and radius of the interval to damp: the spectrum below the block's smallest Ritz value.

    If a repeated eigenvalue fills the block, the interval reaches the requested eigenvalues and the
    filter stalls. Shrinking the interval restores progress.
    """
    upper = (
        min(values[-1], (lower + values[num_pairs - 1]) / 2)
        if is_stalled
        else values[-1]
    )
    upper = max(upper, ROUNDING_TOLERANCE * values[0])
    lower = min(lower, 0.999 * upper)
    return (upper + lower) / 2, (upper - lower) / 2


def _apply_chebyshev_filter(
    multiply: Multiply,
    vectors: np.ndarray,
    products: np.ndarray,
    locked: np.ndarray,
    centre: float,
    radius: float,
    degree: int,
) -> np.ndarray:
    """Apply a Chebyshev polynomial of the covariance to ``vectors`` using the three-term recurrence.

    The polynomial is bounded by 1 on the damped interval and has the fastest possible growth outside it.
    The ``locked`` eigenvectors are projected out at each step so that they do not dominate the result.
    """

    def deflate(block: np.ndarray) -> np.ndarray:
        return block - locked @ (locked.T @ block)

    previous = vectors
    current = deflate(products - centre * vectors) / radius
    for _ in range(degree - 1):
        previous, current = current, deflate(
            2 * (multiply(current) - centre * current) / radius - previous
        )
    return current


class _LanczosProbe:
    """Wraps ``multiply``, adding a Lanczos step on one extra vector per pass to estimate the spectrum's lower bound."""

    def __init__(self, multiply: Multiply, start: np.ndarray):
        self._multiply = multiply
        self._basis = start[:, None] / np.linalg.norm(start)
        self._products = np.empty((len(start), 0))
        self.passes = 0

    def __call__(self, block: np.ndarray) -> np.ndarray:
        self.passes += 1
        probe = self._basis[:, self._products.shape[1] :]
        products, probe_product = np.hsplit(
            self._multiply(np.hstack([block, probe])), [block.shape[1]]
        )
        self._products = np.hstack([self._products, probe_product])
        next_vector = np.linalg.qr(np.hstack([self._basis, probe_product])).Q[
            :, self._basis.shape[1] :
        ]
        self._basis = np.hstack([self._basis, next_vector])
        return products

    def lower_bound(self) -> float:
        """Return the smallest Ritz value minus its residual norm. An overestimate costs passes but not accuracy."""
        basis = self._basis[:, : self._products.shape[1]]
        values, vectors, products = _rayleigh_ritz(lambda _: self._products, basis)
        return max(
            0.0,
            values[-1] - np.linalg.norm(products[:, -1] - values[-1] * vectors[:, -1]),
        )
