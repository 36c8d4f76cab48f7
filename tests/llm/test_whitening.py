from __future__ import annotations

import numpy as np
import pytest

from starmart.llm import bidiagonal, whitening
from starmart.llm.whitening import (
    build_component_report,
    fit_whitening,
    identity_error,
    whiten,
)
from tests.llm.corpus import preserves_extra_columns, add_extra_columns
from tests.support import rows

VECTOR_SCHEMA = "vec_id long, embedding array<double>"
SPECTRA = {
    "spread": np.linspace(9, 1, 40),
    "all equal": np.ones(40),
    "in clusters": np.repeat([5, 5 - 1e-13, 5 - 1e-9, 5 - 1e-6, 2], 8),
    "graded": np.logspace(0, -10, 40),
    "rank three": np.r_[3, 2, 1, np.zeros(37)],
    "single": np.array([4.0]),
}


def random_orthogonal_matrix(rng, size):
    return np.linalg.qr(rng.normal(size=(size, size)))[0]


def to_indexed_rows(matrix):
    return list(enumerate(matrix.tolist()))


@pytest.mark.parametrize("name", SPECTRA)
@pytest.mark.parametrize("rotated", [True, False])
def test_svd_is_accurate_to_double_precision(name, rotated):
    rng = np.random.default_rng(1)
    expected = SPECTRA[name]
    left, right = (
        (
            random_orthogonal_matrix(rng, len(expected))
            if rotated
            else np.eye(len(expected))
        )
        for _ in range(2)
    )
    matrix = left * rng.permutation(expected) @ right
    values, vectors = bidiagonal.compute_svd(matrix, len(expected), floor=1e-12)
    assert values == pytest.approx(expected, abs=1e-13) and len(
        vectors
    ) == np.count_nonzero(expected)
    assert vectors @ vectors.T == pytest.approx(np.eye(len(vectors)), abs=1e-13)
    assert vectors @ matrix.T @ matrix == pytest.approx(
        values[: len(vectors), None] ** 2 * vectors, abs=2e-11
    )


def test_dqds_preserves_relative_accuracy_of_tiny_singular_values():
    diagonal = np.logspace(0, -60, 13)
    superdiagonal = np.logspace(-1, -56, 12)
    squared_values = bidiagonal.dqds(diagonal**2, superdiagonal**2)
    assert np.log(squared_values).sum() == pytest.approx(
        2 * np.log(diagonal).sum(), abs=1e-11
    )
    assert squared_values.sum() == pytest.approx(
        (diagonal**2).sum() + (superdiagonal**2).sum(), rel=1e-14
    )


def test_multi_level_tree_reduction_matches_local_svd(table, monkeypatch):
    monkeypatch.setattr(whitening, "_TRIANGLES_PER_TASK", 3)
    rng = np.random.default_rng(2)
    points = 1000 + rng.normal(size=(700, 12)) * np.logspace(
        2, -5, 12
    ) @ random_orthogonal_matrix(rng, 12)
    vectors_df = table(VECTOR_SCHEMA, to_indexed_rows(points)).repartition(8)
    model = fit_whitening(vectors_df)
    _, singular_values, directions = np.linalg.svd(
        points - points.mean(axis=0), full_matrices=False
    )
    assert model.variances == pytest.approx(singular_values**2 / 700, rel=1e-7, abs=0)
    assert model.explained.sum() == pytest.approx(1)
    assert np.abs(model.directions @ directions.T) == pytest.approx(
        np.eye(12), abs=1e-7
    )
    result = whiten(vectors_df, model)
    expected = (
        (points - points.mean(axis=0)) @ model.directions.T / np.sqrt(model.variances)
    )
    assert np.array(
        [row for _, row in rows(result, "vec_id", "whitened")]
    ) == pytest.approx(expected, abs=1e-5)
    assert (
        identity_error(result) < 1e-7 and identity_error(vectors_df, "embedding") > 100
    )


def test_handles_ragged_and_invalid_vectors_and_tied_variances(table):
    valid = [[1.0], [-1.0, 0.0, 0.0], [0.0, 1.0], [0.0, -1.0]] * 2 + [[]]
    invalid = [None, [1.0, None], [float("nan")], [float("-inf"), 1.0, 1.0, 1.0]]
    vectors_df = add_extra_columns(
        table(VECTOR_SCHEMA, [(None, vector) for vector in valid + invalid]),
        "whitened",
        "vector",
    )
    model = fit_whitening(vectors_df)
    assert model.count == 9 and model.variances == pytest.approx([4 / 9] * 2)
    result = whiten(vectors_df, model)
    assert (
        rows(result, "size(whitened)") == [(None,)] * 4 + [(2,)] * 9
        and identity_error(result) < 1e-14
    )
    assert preserves_extra_columns(result)
    assert rows(whiten(table(VECTOR_SCHEMA, [(1, [1.0] * 4)]), model), "whitened") == [
        (None,)
    ]


def test_report_has_exact_deviations_and_omits_zero_variance_components(table):
    points = np.random.default_rng(3).integers(-(10**8), 10**8, (4, 10)) + 10**12
    vectors_df = table(
        "vec_id long, embedding array<long>", [*to_indexed_rows(points), (9, None)]
    )
    report_df = build_component_report(
        add_extra_columns(vectors_df, "component", "n"), components=8
    )
    exact_deviations = ((4 * points - points.sum(axis=0)).astype(object) ** 2).sum(
        axis=1
    )
    expected = [
        (vec_id, component, 4, exact_deviations[vec_id])
        for vec_id in range(4)
        for component in (1, 2, 3)
    ]
    assert rows(report_df, "vec_id", "component", "n", "deviation") == expected
    assert rows(
        report_df, "round(sum(explained), 9)", "max(identity_error) < 1e-9"
    ) == [(4.0, True)]
    assert preserves_extra_columns(report_df)
    overflow_df = table("embedding array<long>", [([2**62],), ([2**62],), ([0],)])
    assert set(rows(build_component_report(overflow_df, 1), "deviation")) == {(None,)}


@pytest.mark.parametrize("given", [[], [(1, None)], [(1, [])], [(1, [3, 4])] * 3])
def test_report_is_empty_with_fewer_than_two_distinct_vectors(table, given):
    assert (
        rows(
            build_component_report(table("vec_id long, embedding array<int>", given), 8)
        )
        == []
    )


def test_rejects_vectors_exceeding_max_dimensions(table):
    with pytest.raises(ValueError, match="more than"):
        fit_whitening(
            table(VECTOR_SCHEMA, [(1, [0.0] * (whitening.MAX_DIMENSIONS + 1))])
        )
