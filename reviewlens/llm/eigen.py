"""The largest eigenvalues of a symmetric matrix and their vectors, by contour integration (FEAST).

The range of the wanted eigenvalues is cut into intervals with few eigenvalues each. For an interval,
the integral of the resolvent ``(z - V)^-1`` along a circle around it projects onto the eigenvectors
inside; a few complex linear systems approximate it. The Rayleigh-Ritz step takes eigenvalues and
vectors from the projected space, and both are repeated until they settle. The inertia of
``V - t`` tells how many eigenvalues lie above t, so a missed one can't go unnoticed.
"""

from __future__ import annotations

import numpy as np

#: Intervals are halved until they hold this many eigenvalues or fewer.
INTERVAL_VALUES = 8
#: Linear systems for each half circle.
NODES = 12


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and squared off-diagonal of a tridiagonal matrix with the same eigenvalues (Householder)."""
    t = np.array(matrix, np.float64)
    for i in range(len(t) - 2):
        v = t[i + 1 :, i].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        length = np.linalg.norm(v)
        if length:
            v /= length
            t[i + 1 :] -= 2 * np.outer(v, v @ t[i + 1 :])
            t[:, i + 1 :] -= 2 * np.outer(t[:, i + 1 :] @ v, v)
    return np.diag(t).copy(), np.diag(t, 1) ** 2


def count_above(diagonal: np.ndarray, squares: np.ndarray, shift: float) -> int:
    """Number of eigenvalues above ``shift``: positive pivots of the shifted matrix (Sylvester's law of inertia)."""
    least = np.finfo(float).eps * (np.abs(diagonal).max(initial=0) + np.sqrt(squares.max(initial=0))) + np.finfo(float).tiny
    count, pivot = 0, np.inf
    for value, square in zip(diagonal - shift, np.append(0, squares)):
        pivot = value - square / pivot
        if abs(pivot) < least:
            pivot = -least
        count += int(pivot > 0)
    return count


def _inside(matrix: np.ndarray, low: float, high: float, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` eigenvalues between ``low`` and ``high``, and their vectors as columns.

    Many eigenvalues close to the circle need a wider space than the few inside it, so the space
    grows until the result is as exact as double precision allows.
    """
    size, centre, radius = len(matrix), (low + high) / 2, (high - low) / 2
    exact = 32 * np.finfo(float).eps * np.abs(matrix).sum(axis=1).max()
    turns = np.exp(1j * np.pi * (np.arange(NODES) + 0.5) / NODES)
    doublings = range(1, 2 + (size // (count + 4)).bit_length())
    for width in (min(size, (count + 4) << k) for k in doublings):
        space = np.random.default_rng(0).standard_normal((size, width))
        for _ in range(20):
            projected = np.zeros_like(space)
            for turn in turns:
                shifted = (centre + radius * turn) * np.eye(size) - matrix
                projected += (radius * turn / NODES * np.linalg.solve(shifted, space.astype(complex))).real
            basis = np.linalg.qr(projected)[0]
            values, mix = np.linalg.eigh(basis.T @ matrix @ basis)
            space = basis @ mix
            inside = np.flatnonzero((values > low) & (values <= high))
            errors = np.abs(matrix @ space[:, inside] - space[:, inside] * values[inside])
            if len(inside) == count and errors.max() < exact:
                return values[inside], space[:, inside]
    raise ArithmeticError(f"{count} eigenvalues lie between {low} and {high}, but not all were found")


def largest_eigenpairs(matrix: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``wanted`` eigenvalues of a covariance matrix, largest first, and their unit vectors as columns.

    Eigenvalues that can't be told from zero in double precision are left out.
    """
    size = len(matrix)
    top = float(np.abs(matrix).sum(axis=1).max(initial=0))
    if not top:
        return np.empty(0), np.empty((size, 0))
    diagonal, squares = tridiagonal(matrix)
    above = lambda shift: count_above(diagonal, squares, shift)
    floor = 8 * size * np.finfo(float).eps * top
    # Parts of the range from the top down: low, high, and how many eigenvalues lie above each.
    todo, values, vectors = [(floor, 1.01 * top, above(floor), 0)], [], []
    while todo and sum(map(len, values)) < wanted:
        low, high, to_low, to_high = todo.pop()
        count = to_low - to_high
        if count > INTERVAL_VALUES and high - low > 1e-9 * top:
            middle = low + (high - low) * 0.4871  # off the centre, where symmetric data may have an eigenvalue
            between = above(middle)
            todo += [(low, middle, to_low, between), (middle, high, between, to_high)]
        elif count:
            part, columns = _inside(matrix, low, high, count)
            values.append(part[::-1])
            vectors.append(columns[:, ::-1])
    if not values:
        return np.empty(0), np.empty((size, 0))
    return np.concatenate(values)[:wanted], np.concatenate(vectors, axis=1)[:, :wanted]
