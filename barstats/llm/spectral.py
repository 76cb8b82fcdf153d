"""Eigenvectors of a symmetric matrix by spectral divide and conquer.

The polar factor of the shifted matrix is +1 on all eigenvectors above the shift and -1 below it.
It gives a projector onto each of the two subspaces; the matrix, restricted to either one, is
split in the same way until single directions are left. The polar factor comes from the
QR-based dynamically weighted Halley iteration, which needs at most about six steps.
"""

from __future__ import annotations

import numpy as np

SEED = 13
EPS = np.finfo(float).eps


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal factor of a square matrix whose singular values aren't zero."""
    size = len(a)
    x = a / np.linalg.norm(a)
    low = EPS  # a lower bound of the singular values; a too small one only costs a step
    while True:
        d = np.cbrt(4 * (1 - low**2) / low**4)
        weight = np.sqrt(1 + d) + np.sqrt(8 - 4 * d + 8 * (2 - low**2) / (low**2 * np.sqrt(1 + d))) / 2
        b = (weight - 1) ** 2 / 4
        c = weight + b - 1
        q, _ = np.linalg.qr(np.vstack([np.sqrt(c) * x, np.eye(size)]))
        after = b / c * x + (weight - b / c) / np.sqrt(c) * q[:size] @ q[size:].T
        low = min(1.0, low * (weight + b * low**2) / (1 + c * low**2))
        step, x = np.linalg.norm(after - x), after
        if 1 - low < 10 * EPS and step < np.cbrt(EPS):
            return x


def basis(projector: np.ndarray, rank: int) -> np.ndarray:
    """Orthonormal columns that span the range of a projector."""
    columns = np.random.default_rng(SEED).standard_normal((len(projector), rank))
    for _ in range(3):
        columns, _ = np.linalg.qr(projector @ columns)
    return columns


def eigenvectors(matrix: np.ndarray, smallest_spread: float | None = None) -> np.ndarray:
    """Orthonormal eigenvectors of a symmetric matrix as columns, in no order.

    Eigenvalues that differ by less than the rounding error of ``matrix`` count as equal: any
    basis of their subspace is returned.
    """
    size = len(matrix)
    if smallest_spread is None:
        smallest_spread = EPS * np.linalg.norm(matrix)
    centre = np.trace(matrix) / max(1, size)
    spread = np.linalg.norm(matrix - centre * np.eye(size))
    if size < 2 or spread <= smallest_spread:
        return np.eye(size)
    # Eigenvalues lie on both sides of their mean; where one lies on it, the shift moves a little.
    for shift in (0.0, 1e-3, -1e-3, 1e-2, -1e-2, 1e-5, -1e-5):
        above = (polar_factor(matrix - (centre + shift * spread / np.sqrt(size)) * np.eye(size)) + np.eye(size)) / 2
        rank = round(np.trace(above))
        if 0 < rank < size and abs(np.trace(above) - rank) < 1e-6:
            break
    else:
        return np.eye(size)
    parts = []
    for projector, columns in ((above, rank), (np.eye(size) - above, size - rank)):
        part = basis(projector, columns)
        inner = part.T @ matrix @ part
        parts.append(part @ eigenvectors((inner + inner.T) / 2, smallest_spread))
    return np.hstack(parts)


def principal_components(covariance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(eigenvalues, eigenvectors as columns) by falling eigenvalue; each largest entry is positive."""
    vectors = eigenvectors((covariance + covariance.T) / 2)
    values = np.einsum("ij,ij->j", vectors, covariance @ vectors)
    order = np.argsort(-values, kind="stable")
    vectors = vectors[:, order]
    largest = vectors[np.abs(vectors).argmax(axis=0), np.arange(len(order))] if len(order) else np.ones(0)
    return values[order], vectors * np.sign(largest)
