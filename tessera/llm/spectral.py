"""Eigenvectors of a symmetric matrix by spectral divide and conquer.

The polar factor of a matrix shifted by s has the eigenvalues 1 and -1, for
the directions with eigenvalues above and below s.  Half of it plus the
identity projects on the upper ones, so the matrix splits into two smaller
ones, and so on down to single components.  The polar factor comes from
dynamically weighted Halley steps, which need only QR decompositions.
"""

from __future__ import annotations

import numpy as np

_EPS = np.finfo(np.float64).eps


def polar_factor(matrix: np.ndarray) -> np.ndarray:
    """The orthogonal factor of a square matrix without zero singular values."""
    size = len(matrix)
    x = matrix / np.linalg.norm(matrix)
    low = _EPS  # a lower bound of the singular values of x
    for _ in range(30):
        square = low * low
        d = np.cbrt(4 * (1 - square) / (square * square))
        root = np.sqrt(1 + d)
        a = root + np.sqrt(8 - 4 * d + 8 * (2 - square) / (square * root)) / 2
        b = (a - 1) ** 2 / 4
        c = a + b - 1
        q, _ = np.linalg.qr(np.vstack([np.sqrt(c) * x, np.eye(size)]))
        after = (b / c) * x + (a - b / c) / np.sqrt(c) * (q[:size] @ q[size:].T)
        change = np.linalg.norm(after - x)
        x, low = after, min(1.0, low * (a + b * square) / (1 + c * square))
        if change < 1e-14 * size and low > 1 - 1e-8:
            break
    return x


def _split(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Orthonormal bases of the directions above and below some eigenvalue in the middle."""
    size = len(matrix)
    middle = np.trace(matrix) / size
    spread = np.linalg.norm(matrix - middle * np.eye(size)) / np.sqrt(size)
    generator = np.random.default_rng(size)
    # A shift that hits an eigenvalue gives no projector; the next one is a little beside it.
    for aside in (0.0, 0.11, -0.13, 0.29, -0.31, 0.47, -0.53):
        upper = (polar_factor(matrix - (middle + aside * spread) * np.eye(size)) + np.eye(size)) / 2
        rank = round(float(np.trace(upper)))
        if 0 < rank < size and np.linalg.norm(upper @ upper - upper) < 1e-10 * size:
            bases = []
            for projector, width in ((upper, rank), (np.eye(size) - upper, size - rank)):
                basis = generator.standard_normal((size, width))
                for _ in range(2):
                    basis, _ = np.linalg.qr(projector @ basis)
                bases.append(basis)
            return bases[0], bases[1]
    raise ArithmeticError("no shift separates the eigenvalues")


def top_components(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` greatest eigenvalues, falling, and their unit eigenvectors as columns."""
    size = len(matrix)
    count = min(count, size)
    negligible = 4 * _EPS * np.linalg.norm(matrix)
    values: list[float] = []
    vectors: list[np.ndarray] = []
    waiting = [np.eye(size)]  # bases of subspaces still to be split, the one with the greatest eigenvalues last
    while waiting and len(values) < count:
        basis = waiting.pop()
        inner = basis.T @ matrix @ basis
        inner = (inner + inner.T) / 2
        if np.linalg.norm(inner - np.diag(np.diag(inner))) <= negligible:
            order = np.argsort(-np.diag(inner), kind="stable")
            values += np.diag(inner)[order].tolist()
            vectors += list(basis[:, order].T)
        else:
            upper, lower = _split(inner)
            waiting += [basis @ lower, basis @ upper]
    return np.array(values[:count]), np.array(vectors[:count]).reshape(-1, size).T
