from __future__ import annotations

import numpy as np
import pytest

from starmart.llm import embeddings, flat_graph
from starmart.llm.embeddings import GraphIndexConfig, find_near_duplicate_vectors
from tests.llm.corpus import preserves_extra_columns, add_extra_columns
from tests.support import rows

VECTOR_SCHEMA = "vec_id long, embedding array<float>, label int"
RESULT_COLUMNS = ("vec_id", "n_links", "component_id", "kept")


def normalize_rows(matrix):
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def test_robust_prune_prefers_diverse_neighbors_over_nearer_ones():
    angles = np.radians([0, 10, 20, -30])
    points = np.stack([np.cos(angles), np.sin(angles)], axis=1)
    assert flat_graph.robust_prune(
        points, np.array([0]), np.array([[2, -1, 3, 1]]), 3, 1.2
    ).tolist() == [[1, 3, -1]]


def test_range_search_finds_isolated_neighbors_and_is_not_capped_by_beam_width():
    rng = np.random.default_rng(1)
    points = rng.normal(size=(900, 32))
    points[600:] = points[0] + 0.1 * points[600:]
    points = normalize_rows(points).astype(np.float32)
    queries = normalize_rows(points[:200] + 0.03 * rng.normal(size=(200, 32))).astype(
        np.float32
    )
    graph = flat_graph.build_graph(points, degree=16, beam=24, alpha=1.2)
    query_ids, hits = flat_graph.range_search(points, graph, queries, 0.93, beam=24)
    assert (
        graph.shape == (900, 16)
        and (query_ids == 0).sum() == 301
        and (query_ids == hits).sum() >= 190
    )


def test_sharded_index_meets_recall_target_against_brute_force(table):
    rng = np.random.default_rng(2)
    points = rng.normal(size=(1200, 24))
    points[400:800] = points[:400] + rng.uniform(0.1, 0.5, (400, 1)) * points[400:800]
    points[800:] = points[0] + 0.1 * points[800:]
    points, labels = points.astype(np.float32), np.arange(1200) % 7 == 3
    vectors = table(
        VECTOR_SCHEMA,
        [
            (n, point.tolist(), int(label))
            for n, (point, label) in enumerate(zip(points, labels))
        ],
    )
    result = find_near_duplicate_vectors(
        vectors, index=GraphIndexConfig(shard_size=150, fanout=6)
    )
    _, link_counts, components, kept, audited_recall = map(
        np.array, zip(*rows(result, *RESULT_COLUMNS, "audited_recall"))
    )

    normalized = normalize_rows(points.astype(float))
    adjacency = (normalized @ normalized.T >= 0.93) & (labels[:, None] == labels)
    true_components = np.arange(1200)
    for _ in range(10):
        true_components = np.where(adjacency, true_components, 1200).min(axis=1)
    expected = adjacency.sum(axis=1) - 1
    recall = (link_counts[expected > 0] / expected[expected > 0]).mean()
    assert (
        (link_counts <= expected).all()
        and recall >= 0.95
        and 0.95 <= audited_recall[0] <= recall + 0.02
    )
    assert (true_components[components] == true_components).all() and (
        components == true_components
    ).mean() >= 0.95
    assert (kept == (components == np.arange(1200))).all()


def test_dense_cluster_spanning_many_shards_is_fully_linked_on_first_attempt(table):
    rng = np.random.default_rng(3)
    points = (
        1
        + rng.normal(size=(3000, 24))
        * np.where(np.arange(3000) < 20, 0.3, 0.03)[:, None]
    )
    normalized = normalize_rows(points.astype(np.float32).astype(float))
    vectors = table(
        VECTOR_SCHEMA, [(n, point.tolist(), 0) for n, point in enumerate(points)]
    )
    result = find_near_duplicate_vectors(
        vectors, index=GraphIndexConfig(shard_size=200, attempts=1)
    )
    expected = (normalized @ normalized.T >= 0.93).sum(axis=1) - 1
    link_counts = np.array([count for _, count in rows(result, "vec_id", "n_links")])
    assert (link_counts <= expected).all() and link_counts[20:].min() >= 2979


def test_audit_measures_recall_with_fixed_sample_size_when_there_are_no_links(
    table, monkeypatch
):
    sample_sizes = []
    map_batches = embeddings.map_batches

    def map_batches_spy(nodes, func, fields):
        sample_sizes.extend(len(sample) for sample in func.args[:-1])
        return map_batches(nodes, func, fields)

    monkeypatch.setattr(embeddings, "map_batches", map_batches_spy)
    for count in (600, 2400):
        isolated_rows = [
            (n, point.tolist(), 0)
            for n, point in enumerate(np.random.default_rng(4).normal(size=(count, 32)))
        ]
        result = find_near_duplicate_vectors(
            table(VECTOR_SCHEMA, isolated_rows), index=GraphIndexConfig(audit_size=100)
        )
        assert set(rows(result, "n_links", "kept", "audited_recall >= 0.95")) == {
            (0, True, True)
        }
    assert sample_sizes == [200, 200]


def test_threshold_is_inclusive_for_high_dimensional_vectors_and_probes_do_not_merge_components(
    table,
):
    at_threshold = [[1.0, 0.0, 0.0, 0.0] * 4096, [1.0] * 16_384]
    below_threshold = [
        [np.cos(angle), np.sin(angle)] for angle in np.radians([0, 70, 140, 210, 280])
    ]
    result = find_near_duplicate_vectors(
        table(
            VECTOR_SCHEMA,
            [(n, vector, 0) for n, vector in enumerate(at_threshold + below_threshold)],
        ),
        0.5,
    )
    assert rows(result, *RESULT_COLUMNS) == [
        (0, 1, 0, True),
        (1, 1, 0, False),
        *((n, 0, n, True) for n in range(2, 7)),
    ]


def test_dense_cluster_does_not_mask_recall_loss_at_cell_boundaries(table):
    rng = np.random.default_rng(5)
    points = normalize_rows(rng.normal(size=(2400, 24)))
    points[:40] = points[40:80] + 0.33 * points[:40]
    points[1200:] = points[1200] + 0.03 * points[1200:]
    vectors = table(
        VECTOR_SCHEMA, [(n, point.tolist(), 0) for n, point in enumerate(points)]
    )
    low_recall_config = GraphIndexConfig(
        shard_size=100, overlap=1, fanout=3, attempts=1
    )
    with pytest.raises(RuntimeError, match="only [1-8].% of the audited links"):
        find_near_duplicate_vectors(vectors, index=low_recall_config)


def test_edge_case_vectors(table):
    nan, inf = float("nan"), float("inf")
    invalid_vectors = [None, [], [0.0, 0.0], [1.0, None], [1.0, nan], [inf, 1.0]] * 2
    input_rows = [
        *[(1, [1.0, 0.0], 0)] * 2,
        (2, [3e38, 1e38], 0),
        (3, [3e-30, 2e-30], 0),
        (None, [2.0, 0.0], 0),
    ]
    input_rows += [
        (4, [1.0, 0.0], 1),
        (5, [1.0, 0.0, 0.0], 0),
        (6, [1.0, 0.0], None),
        (7, [1.0, 0.0], None),
    ]
    input_rows += [(n, vector, 0) for n, vector in enumerate(invalid_vectors, 8)]
    result = find_near_duplicate_vectors(
        add_extra_columns(table(VECTOR_SCHEMA, input_rows), "kept")
    )
    expected_linked = [
        (None, 3, 1, False),
        (1, 3, 1, True),
        (1, 3, 1, True),
        (2, 4, 1, False),
        (3, 1, 1, False),
    ]
    assert rows(result, *RESULT_COLUMNS) == expected_linked + [
        (n, 0, n, True) for n in range(4, 20)
    ]
    assert preserves_extra_columns(result)


def test_empty_table(table):
    assert rows(find_near_duplicate_vectors(table(VECTOR_SCHEMA, []))) == []
