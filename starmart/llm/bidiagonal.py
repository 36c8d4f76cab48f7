"""Compute the singular values and right singular vectors of a small square matrix without forming its Gram matrix.

Householder reflections reduce the matrix to bidiagonal form. The differential qd algorithm with shifts (Fernando and
Parlett, 1994) computes its singular values to high relative accuracy, and twisted factorizations (Dhillon and Parlett,
2004) give each vector in linear time. Both operate on `q` and `e`, the squared diagonal and superdiagonal.
"""

from __future__ import annotations

import numpy as np

_EPSILON = float(np.finfo(float).eps)
# Eigenvalues with a smaller relative gap may get the same eigenvector from their twisted factorizations.
_CLUSTER_GAP = 1e-8
_INVERSE_ITERATIONS = 3


def compute_svd(
    matrix: np.ndarray, num_vectors: int, floor: float = 0.0
) -> tuple[np.ndarray, np.ndarray]:
    """Return all singular values in descending order, and the leading right singular vectors as rows.

    At most `num_vectors` vectors are returned, and only for singular values greater than `floor`.
    """
    scale = np.abs(matrix).max(initial=0.0) or 1.0
    diagonal, superdiagonal, basis = bidiagonalize(matrix / scale)
    eigenvalues = dqds(diagonal**2, superdiagonal**2)
    values = np.sqrt(eigenvalues) * scale
    return (
        values,
        compute_eigenvectors(
            diagonal, superdiagonal, eigenvalues[values > floor][:num_vectors]
        )
        @ basis.T,
    )


def bidiagonalize(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Factor the matrix as `U @ B @ V.T` and return the diagonal and superdiagonal of `B`, and the orthogonal `V`."""
    reduced = matrix.astype(float)
    basis = np.eye(len(matrix))
    for step in range(len(matrix) - 1):
        normal = _householder_vector(reduced[step:, step])
        reduced[step:, step:] -= np.outer(2 * normal, normal @ reduced[step:, step:])
        normal = _householder_vector(reduced[step, step + 1 :])
        for columns in (reduced[step:, step + 1 :], basis[:, step + 1 :]):
            columns -= np.outer(columns @ normal, 2 * normal)
    return reduced.diagonal(), reduced.diagonal(1), basis


def dqds(q: np.ndarray, e: np.ndarray) -> np.ndarray:
    """Return the squared singular values in descending order.

    Each shift is the reciprocal of the trace of the inverse. It never exceeds the smallest eigenvalue, which preserves
    positivity, and it converges to that value quadratically. The matrix is split wherever an `e` entry is negligible.
    """
    eigenvalues = []
    stack = [(q.tolist(), e.tolist(), 0.0)] if len(q) else []
    while stack:
        q, e, total_shift = stack.pop()
        pivots = [q[0]]
        while len(pivots) < len(q) and (e_i := e[len(pivots) - 1]) > _EPSILON**2 * (
            total_shift + pivots[-1]
        ):
            pivots.append(q[len(pivots)] * (pivots[-1] / (pivots[-1] + e_i)))
        if (split := len(pivots)) < len(q):
            stack += [
                (q[:split], e[: split - 1], total_shift),
                (q[split:], e[split:], total_shift),
            ]
        elif len(q) == 1:
            eigenvalues.append(q[0] + total_shift)
        else:
            shift = (
                (1 - 16 * len(q) * _EPSILON) / sum(1 / pivot for pivot in pivots)
                if min(pivots)
                else 0.0
            )
            stack.append((*_dqds_step(q, e, shift), total_shift + shift))
    return np.sort(eigenvalues)[::-1]


def compute_eigenvectors(
    diagonal: np.ndarray, superdiagonal: np.ndarray, eigenvalues: np.ndarray
) -> np.ndarray:
    """Return orthonormal eigenvectors of `B.T @ B` as rows, given its largest `eigenvalues`, which must be positive."""
    vectors = np.zeros((len(eigenvalues), len(diagonal)))
    rng = np.random.default_rng(0)
    for i, eigenvalue in enumerate(eigenvalues.tolist()):
        if not i or eigenvalues[i - 1] - eigenvalue > _CLUSTER_GAP * eigenvalue:
            vectors[i] = _orthonormalize(
                _TwistedFactorization(
                    diagonal, superdiagonal, eigenvalue
                ).null_vector(),
                vectors[:i],
            )
            continue
        # With a shift just outside the cluster, inverse iteration amplifies all of its eigenvectors about equally,
        # so orthogonalization leaves the directions that have not been found yet.
        factorization = _TwistedFactorization(
            diagonal, superdiagonal, eigenvalue * (1 + 256 * _EPSILON)
        )
        vectors[i] = rng.normal(size=len(diagonal))
        for _ in range(_INVERSE_ITERATIONS):
            vectors[i] = _orthonormalize(factorization.solve(vectors[i]), vectors[:i])
    return vectors


class _TwistedFactorization:
    """Factorization of `B.T @ B - shift * I` from both ends, twisted at the row with the smallest absolute residual."""

    def __init__(
        self, diagonal: np.ndarray, superdiagonal: np.ndarray, shift: float
    ) -> None:
        q = (diagonal**2).tolist()
        e = (superdiagonal**2).tolist()
        tiny = _EPSILON**2 * shift
        forward_pivots, forward_aux = [], [-shift]
        for q_i, e_i in zip(q, e):
            forward_pivots.append(q_i + forward_aux[-1] or tiny)
            forward_aux.append(e_i * forward_aux[-1] / forward_pivots[-1] - shift)
        backward_pivots = []
        backward_aux = [q[-1] - shift]
        for q_i, e_i in zip(q[-2::-1], e[::-1]):
            backward_pivots.append(e_i + backward_aux[-1] or tiny)
            backward_aux.append(q_i * backward_aux[-1] / backward_pivots[-1] - shift)
        backward_pivots.reverse()
        residuals = np.add(forward_aux, backward_aux[::-1]) + shift
        self._twist = twist = int(np.abs(residuals).argmin())
        self._pivots = np.array(
            [
                *forward_pivots[:twist],
                residuals[twist] or tiny,
                *backward_pivots[twist:],
            ]
        )
        self._factors = (
            diagonal[:-1] * superdiagonal / np.delete(self._pivots, twist)
        ).tolist()

    def null_vector(self) -> np.ndarray:
        return self._outward(
            [float(row == self._twist) for row in range(len(self._pivots))]
        )

    def solve(self, rhs: np.ndarray) -> np.ndarray:
        values = rhs.tolist()
        for row in range(self._twist):
            values[row + 1] -= self._factors[row] * values[row]
        for row in reversed(range(self._twist, len(values) - 1)):
            values[row] -= self._factors[row] * values[row + 1]
        return self._outward((values / self._pivots).tolist())

    def _outward(self, values: list[float]) -> np.ndarray:
        for row in reversed(range(self._twist)):
            values[row] -= self._factors[row] * values[row + 1]
        for row in range(self._twist, len(values) - 1):
            values[row + 1] -= self._factors[row] * values[row]
        return np.array(values)


def _householder_vector(vector: np.ndarray) -> np.ndarray:
    """Return the unit Householder vector that reflects `vector` onto the first axis, or zeros if already aligned."""
    if not vector[1:].any():
        return np.zeros(len(vector))
    normal = vector / np.abs(vector).max()
    normal[0] += np.copysign(np.linalg.norm(normal), normal[0])
    return normal / np.linalg.norm(normal)


def _dqds_step(
    q: list[float], e: list[float], shift: float
) -> tuple[list[float], list[float]]:
    new_q, new_e, pivot = [], [], q[0] - shift
    for q_next, e_i in zip(q[1:], e):
        new_q.append(pivot + e_i)
        new_e.append(q_next * (e_i / new_q[-1]))
        pivot = max(q_next * (pivot / new_q[-1]) - shift, 0.0)
    return [*new_q, pivot], new_e


def _orthonormalize(vector: np.ndarray, basis: np.ndarray) -> np.ndarray:
    for _ in range(2):
        vector = vector - basis @ vector @ basis
        vector /= np.linalg.norm(vector)
    return vector
