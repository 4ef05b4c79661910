"""Leading eigenpairs of a symmetric matrix by spectral divide and conquer.

The orthogonal polar factor of a shifted matrix has eigenvalue 1 for each
eigenvalue above the shift and -1 for each below it. Half its sum with the
identity therefore projects onto an invariant subspace. The matrix is restricted
to both subspaces, and each is split again until single components are left.
Polar factors come from QDWH iterations, which take about six steps at any
condition. The work depends on the size of the matrix only.
"""

from __future__ import annotations

import numpy as np

EPS = float(np.finfo(np.float64).eps)


def polar_factor(matrix: np.ndarray) -> np.ndarray:
    """Orthogonal polar factor of a symmetric matrix by dynamically weighted Halley steps.

    For a singular matrix the result is not orthogonal; callers have to check it.
    """
    size = len(matrix)
    x, eye, least = matrix / np.linalg.norm(matrix), np.eye(size), EPS
    while True:
        square = least * least
        root = np.sqrt(1 + np.cbrt(4 * (1 - square) / square ** 2))
        a = root + np.sqrt(8 - 4 * (root * root - 1) + 8 * (2 - square) / (square * root)) / 2
        b = (a - 1) ** 2 / 4
        c = a + b - 1
        q, _ = np.linalg.qr(np.vstack((np.sqrt(c) * x, eye)))
        step = (b / c) * x + (a - b / c) / np.sqrt(c) * (q[:size] @ q[size:].T)
        step = (step + step.T) / 2
        moved, x = np.linalg.norm(step - x), step
        least = min(1.0, least * (a + b * square) / (1 + c * square))
        if 1 - least < 10 * EPS and moved < np.cbrt(EPS):
            return x


def _split(matrix: np.ndarray, noise: float) -> tuple[np.ndarray, int] | None:
    """Orthogonal basis whose first columns span the upper invariant subspace, and their number.

    None where all eigenvalues are equal up to ``noise``. Eigenvalues lie on both
    sides of every shift tried, and there are more shifts than eigenvalues, so
    that one of them meets none.
    """
    size = len(matrix)
    mean = np.trace(matrix) / size
    spread = np.linalg.norm(matrix - mean * np.eye(size)) / np.sqrt(size)
    if spread <= noise:
        return None
    random = np.random.default_rng(size).standard_normal((size, size))
    for k in range(size + 1):
        shift = mean + (-1) ** k * ((k + 1) // 2) / (size + 1) * spread / np.sqrt(size)
        signs = polar_factor(matrix - shift * np.eye(size))
        above = round((np.trace(signs) + size) / 2)
        if 0 < above < size and np.linalg.norm(signs @ signs - np.eye(size)) < 1e-10 * size:
            upper = (signs + np.eye(size)) / 2
            basis = random
            for _ in range(2):
                basis, _ = np.linalg.qr(np.hstack((upper @ basis[:, :above], basis[:, above:] - upper @ basis[:, above:])))
            return basis, above
    return None


def leading_eigenpairs(matrix: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues, falling, and their unit eigenvectors as columns."""
    size = len(matrix)
    noise = EPS * size * np.linalg.norm(matrix)

    def solve(part: np.ndarray, basis: np.ndarray, count: int) -> np.ndarray:
        split = _split(part, noise) if len(part) > 1 else None
        if split is None:
            return basis[:, :count]
        turn, above = split
        columns = []
        for side, some in ((turn[:, :above], count), (turn[:, above:], count - above)):
            if some > 0:
                inner = side.T @ part @ side
                columns.append(solve((inner + inner.T) / 2, basis @ side, min(some, side.shape[1])))
        return np.hstack(columns)

    vectors = solve((matrix + matrix.T) / 2, np.eye(size), min(wanted, size))
    vectors /= np.linalg.norm(vectors, axis=0)
    values = np.einsum("ij,ik,kj->j", vectors, matrix, vectors)
    order = np.argsort(-values, kind="stable")
    return values[order], vectors[:, order]
