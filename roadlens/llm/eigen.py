"""Largest eigenvalues of a symmetric matrix by contour integration (FEAST).

The integral of (zI - V)^-1 around an interval of the real axis is the projector onto the
eigenvectors whose eigenvalues lie inside. Quadrature needs the resolvent at a few complex
shifts only; applied to some random vectors it leaves a subspace from which Rayleigh-Ritz
takes the eigenpairs. Inertia counts tell beforehand how many eigenvalues an interval holds and
afterwards that none is missing.
"""

from __future__ import annotations

import numpy as np

#: Quadrature points on the half circle above the axis.
POINTS = 8
#: An interval reaches down to this share of its upper end at most, so that its circle fits its eigenvalues.
REACH = 0.125
ROUNDS = 6


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and off-diagonal of a similar tridiagonal matrix, by Householder reflections."""
    a = np.array(matrix, dtype=np.float64)
    for i in range(len(a) - 2):
        mirror = a[i + 1:, i].copy()
        mirror[0] += np.copysign(np.linalg.norm(mirror), mirror[0])
        if length := np.linalg.norm(mirror):
            mirror /= length
            a[i + 1:, i:] -= 2 * np.outer(mirror, mirror @ a[i + 1:, i:])
            a[i:, i + 1:] -= 2 * np.outer(a[i:, i + 1:] @ mirror, mirror)
    return a.diagonal().copy(), a.diagonal(-1).copy()


class Inertia:
    """Counts the eigenvalues above a shift: the positive pivots of V - shift * I."""

    def __init__(self, matrix: np.ndarray):
        self.diagonal, below = tridiagonal(matrix)
        self.squares = np.append(0.0, below**2)
        largest = np.abs(matrix).sum(axis=1).max(initial=0)  # no eigenvalue is larger
        #: Eigenvalues are known to about this.
        self.rounding = 8 * len(matrix) * np.finfo(np.float64).eps * largest
        self.largest = largest + self.rounding

    def above(self, shift: float) -> int:
        count, pivot = 0, 1.0
        for entry, square in zip(self.diagonal, self.squares):
            pivot = entry - shift - square / pivot
            if abs(pivot) < 1e-30 * self.largest:
                pivot = -1e-30 * self.largest
            count += pivot > 0
        return count


def lower_end(inertia: Inertia, high: float, wanted: int) -> float:
    """Where an interval up to ``high`` begins: it holds ``wanted`` eigenvalues or all within REACH, more only if
    some are too alike to be told apart."""
    low, over, known = high * REACH, high, inertia.above(high)
    while inertia.above(low) - known > wanted and over - low > 1e-12 * high:
        middle = (low + over) / 2
        if inertia.above(middle) - known >= wanted:
            low = middle
        else:
            over = middle
    while inertia.above(low - inertia.rounding) != inertia.above(low + inertia.rounding):  # an eigenvalue at the edge
        low -= 4 * inertia.rounding
    return low


def in_interval(matrix: np.ndarray, low: float, high: float, count: int,
                rounding: float) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` eigenvalues between ``low`` and ``high``, and their unit eigenvectors as columns."""
    size, identity = len(matrix), np.eye(len(matrix))
    nodes, weights = np.polynomial.legendre.leggauss(POINTS)
    turns = np.exp(0.5j * np.pi * (1 - nodes))
    centre, radius = (low + high) / 2, (high - low) / 2
    random, columns = np.random.default_rng(count), min(size, 2 * count + 4)
    while True:
        basis = random.standard_normal((size, columns))
        for _ in range(ROUNDS):
            projected = sum(weight * (turn * np.linalg.solve((centre + radius * turn) * identity - matrix, basis)).real
                            for turn, weight in zip(turns, weights))
            basis = np.linalg.qr(projected)[0]
            values, mix = np.linalg.eigh(basis.T @ matrix @ basis)
            basis = basis @ mix
            inside = (values > low) & (values <= high)
            residual = np.linalg.norm(matrix @ basis[:, inside] - basis[:, inside] * values[inside], axis=0)
            if inside.sum() == count and residual.max() <= rounding:
                return values[inside], basis[:, inside]
        if columns == size:
            raise ArithmeticError(f"{count} eigenvalues between {low} and {high}, but {inside.sum()} found")
        columns = min(size, 2 * columns)  # more eigenvalues lie close around the interval than the subspace holds


def largest_eigenpairs(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``count`` eigenvalues of a covariance matrix, falling, and their unit eigenvectors as columns.

    Eigenvalues that are zero but for rounding are left out.
    """
    values, vectors = [], []
    inertia = Inertia(matrix)
    high, zero = inertia.largest, inertia.rounding
    wanted = min(count, inertia.above(zero)) if high > 0 else 0
    while len(values) < wanted:
        low = max(zero, lower_end(inertia, high, wanted - len(values)))
        if held := inertia.above(low) - inertia.above(high):
            found, columns = in_interval(matrix, low, high, held, inertia.rounding)
            values += found[::-1].tolist()
            vectors += columns.T[::-1].tolist()
        high = low
    return np.array(values[:wanted]), np.array(vectors[:wanted]).reshape(-1, len(matrix)).T
