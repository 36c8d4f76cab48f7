"""Exact inner products of integer vectors using Strassen's algorithm (1969): seven half-size products instead of eight.

The algorithm only adds, subtracts and multiplies, and these operations are exact modulo 2**64 on 64-bit integers. A
result that fits in 64 bits is therefore correct even if an intermediate sum overflows.
"""

from __future__ import annotations

import numpy as np


def inner_products(
    left_vectors: np.ndarray, right_vectors: np.ndarray, leaf: int = 16
) -> np.ndarray:
    """Compute `left_vectors @ right_vectors.T` for int64 matrices, halving until a dimension would be below `leaf`."""
    levels = max(
        (min(*left_vectors.shape, len(right_vectors)) // leaf).bit_length() - 1, 0
    )
    left, right = (
        np.pad(matrix, [(0, -dim % 2**levels) for dim in matrix.shape])
        for matrix in (left_vectors, right_vectors)
    )
    return _strassen_multiply(left, np.ascontiguousarray(right.T), levels)[
        : len(left_vectors), : len(right_vectors)
    ]


def _strassen_multiply(left: np.ndarray, right: np.ndarray, levels: int) -> np.ndarray:
    if not levels:
        return np.einsum("ik,kj->ij", left, right)
    (a, b, c, d), (e, f, g, h) = _split_quadrants(left), _split_quadrants(right)
    factors = (
        (a + d, e + h),
        (c + d, e),
        (a, f - h),
        (d, g - e),
        (a + b, h),
        (c - a, e + f),
        (b - d, g + h),
    )
    m1, m2, m3, m4, m5, m6, m7 = (
        _strassen_multiply(lhs, rhs, levels - 1) for lhs, rhs in factors
    )
    product = np.empty((len(left), right.shape[1]), np.int64)
    for quadrant, value in zip(
        _split_quadrants(product),
        (m1 + m4 - m5 + m7, m3 + m5, m2 + m4, m1 - m2 + m3 + m6),
    ):
        quadrant[:] = value
    return product


def _split_quadrants(matrix: np.ndarray) -> tuple[np.ndarray, ...]:
    mid_row = len(matrix) // 2
    mid_col = matrix.shape[1] // 2
    return (
        matrix[:mid_row, :mid_col],
        matrix[:mid_row, mid_col:],
        matrix[mid_row:, :mid_col],
        matrix[mid_row:, mid_col:],
    )
