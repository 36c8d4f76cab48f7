from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from starmart.llm import strassen
from starmart.llm.hard_negatives import Mining, TilingConfig, mine_hard_negatives
from tests.llm.corpus import add_extra_columns
from tests.support import rows

VECTOR_SCHEMA = "vec_id long, embedding array<double>, label int"


def brute_force_triplets(vectors, is_anchor, mining=Mining()):
    quantized = [
        (vec_id, [math.floor(mining.scale * x) for x in vector], label)
        for vec_id, vector, label in vectors
    ]
    triplets = []
    for anchor_id, anchor_vector, anchor_label in (
        row for row in quantized if is_anchor(row[0])
    ):
        scored = [
            (sum(x * y for x, y in zip(anchor_vector, vector)), vec_id, label)
            for vec_id, vector, label in quantized
        ]
        scored = sorted(
            (row for row in scored if row[1] != anchor_id),
            key=lambda row: (-row[0], row[1]),
        )
        for positive_score, positive_id, _ in [
            row for row in scored if row[2] == anchor_label
        ][: mining.positives]:
            low, high = (
                mining.lowest_percent * positive_score,
                mining.highest_percent * positive_score,
            )
            negatives = [
                row
                for row in scored
                if row[2] != anchor_label and low <= 100 * row[0] <= high
            ][: mining.negatives]
            triplets += [
                (anchor_id, positive_id, rank, vec_id, positive_score, score)
                for rank, (score, vec_id, _) in enumerate(negatives, 1)
            ]
    return sorted(triplets)


@pytest.mark.parametrize(
    "shape", [(1, 1, 1), (5, 3, 9), (33, 70, 129), (64, 64, 64), (0, 4, 3)]
)
def test_inner_products_are_exact_for_any_shape_despite_intermediate_overflow(shape):
    rng, (n_left, dim, n_right) = np.random.default_rng(1), shape
    limit = int(math.sqrt((2**63 - 1) // dim))
    left, right = (
        rng.choice([-limit + 1, limit - 1, 3], (size, dim))
        for size in (n_left, n_right)
    )
    assert (
        strassen.inner_products(left, right, leaf=2)
        == left.astype(object) @ right.astype(object).T
    ).all()


def test_strassen_uses_seven_multiplications_per_recursion_level(monkeypatch):
    leaf_shapes, einsum = [], np.einsum
    monkeypatch.setattr(
        np, "einsum", lambda *args: leaf_shapes.append(args[1].shape) or einsum(*args)
    )
    strassen.inner_products(np.ones((126, 64), np.int64), np.ones((1000, 64), np.int64))
    assert leaf_shapes == [(32, 16)] * 49


@pytest.mark.parametrize(
    "tiling",
    [TilingConfig(), TilingConfig(block_numbers=40 * 90, anchors=33, candidates=35)],
)
def test_triplets_match_brute_force_reference(table, tiling):
    rng = np.random.default_rng(2)
    points = rng.integers(-2, 3, (600, 40)) / 256
    points[400:] = points[4]
    vectors = [
        (n, point.tolist(), 0 if n % 3 else n % 11) for n, point in enumerate(points)
    ] + [(600, [0.1] * 40, 77)]
    result = mine_hard_negatives(
        table(VECTOR_SCHEMA, vectors).repartition(3),
        F.col("vec_id") % 4 == 0,
        tiling=tiling,
    )
    assert (
        rows(result)
        == brute_force_triplets(vectors, lambda vec_id: vec_id % 4 == 0)
        != []
    )


def test_score_bounds_are_inclusive_and_invalid_rows_are_ignored(table):
    valid_rows = [
        ("a", [1.0], "x"),
        ("p", [100.0, 7.0], "x"),
        ("zero", [], "x"),
        ("opposite", [-100.0], "x"),
    ]
    valid_rows += [
        (f"n{score}", [float(score)] + [0.0] * 3000, "y")
        for score in (96, 95, 50, 49, 0, -70)
    ]
    invalid_rows = [
        (None, [70.0], "y"),
        ("u", [70.0], None),
        ("v", None, "y"),
        ("w", [70.0, None], "y"),
    ]
    invalid_rows += [
        ("z", [70.0, value], "y") for value in (math.nan, math.inf, 1e300, 2.0**31)
    ]
    vectors = table(
        "vec_id string, embedding array<double>, label string",
        valid_rows * 2 + invalid_rows,
    )
    result = mine_hard_negatives(
        add_extra_columns(vectors, "row", "score"),
        F.col("vec_id") == "a",
        Mining(scale=1),
    )
    assert rows(result) == [
        ("a", "p", 1, "n95", 100, 95),
        ("a", "p", 2, "n50", 100, 50),
        ("a", "zero", 1, "n0", 0, 0),
    ]


@pytest.mark.parametrize("given", [[], [(1, [1.0], 0), (2, [1.0], 0)]])
def test_empty_or_single_label_input_yields_no_triplets(table, given):
    assert rows(mine_hard_negatives(table(VECTOR_SCHEMA, given), F.lit(True))) == []
