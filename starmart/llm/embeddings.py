"""Detect near-duplicate vectors using robust-pruned proximity graphs on overlapping cluster shards.

Identical vectors are deduplicated into one node. A graph is built per shard, each node's adjacency lists are merged
across shards, and every node is queried against its shards. Hits are verified in double precision. Tasks return only
link counts and a spanning forest, so the pairs in a large group are never materialized in the output.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm import flat_graph
from starmart.llm.arrays import count_distinct_pairs
from starmart.llm.frames import map_batches, map_groups, settle, with_lookup
from starmart.llm.vector_shards import assign_overlapping_shards, normalize_vectors
from starmart.operators.graphs import connected_components
from starmart.operators.joins import lookup

# Search slightly below the threshold: the search uses single precision, and near misses can lead to further hits.
_SEARCH_MARGIN = 0.02
_AUDIT_BATCH_ROWS = 2048
# Probes are generated this far above the threshold so that they still link after rounding to single precision.
_PROBE_MARGIN = 1e-5


@dataclass(frozen=True)
class GraphIndexConfig:
    """Settings for sharding, graph construction and the recall audit.

    A synthetic probe is generated for each of `audit_size` nodes, just above the similarity threshold. Probes are
    routed and searched like other nodes but represent no rows, so they measure recall even when real links are rare.
    The audit computes brute-force ground truth for the probes, for `audit_size` clique nodes (whose links are counted
    in bulk), and for as many non-clique nodes. If mean recall inside or outside cliques is below `min_recall`, the
    index is rebuilt with more overlap and a wider beam. The run fails once all `attempts` are exhausted.
    """

    shard_size: int = 1024
    overlap: int = 2
    fanout: int = 64
    degree: int = 16
    beam: int = 24
    alpha: float = 1.2
    audit_size: int = 1000
    min_recall: float = 0.95
    attempts: int = 4


def find_near_duplicate_vectors(
    vectors: DataFrame,
    min_cosine: float = 0.93,
    index: GraphIndexConfig = GraphIndexConfig(),
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """Add `n_links`, `component_id` (the lowest ID in the connected component), `kept` and the run's `audited_recall`.

    Two rows are linked if they share a label and dimension and the search finds a cosine similarity of at least
    `min_cosine`. A row has no links if its label is null or its vector is null, empty, all zeros, or contains a null or
    non-finite value. Duplicate rows link to each other. A row is `kept` if its ID equals its `component_id`, which is
    null only if all IDs in the component are null. Vectors may have any dimension, existing columns with the output
    names are overwritten, and empty input gives an empty result. `audited_recall` is the lower of the clique and
    non-clique recalls, or null if no vector can link. Raises `RuntimeError` if recall stays below `index.min_recall`.

    Links within the dense core of a very large group are counted without a search. The cost is quadratic only in the
    number of members around that core, and that work is distributed across many tasks.
    """
    vector = F.col(vector_col)
    is_finite = F.forall(vector, lambda x: F.abs(x) < float("inf"))
    is_valid = (
        F.col(label_col).isNotNull() & is_finite & F.exists(vector, lambda x: x != 0)
    )
    blocking_key = F.when(is_valid, F.xxhash64(label_col, F.size(vector)))
    join_keys = {
        "family": blocking_key,
        "hash": F.xxhash64(vector),
        "check": F.hash(vector),
    }
    valid_rows = (
        vectors.select(*join_keys.values(), vector, id_col)
        .toDF(*join_keys, "vector", "id")
        .filter("family IS NOT NULL")
    )
    deduplicated = valid_rows.groupBy(*join_keys, "vector").agg(
        F.count("*").alias("copies"), F.min("id").alias("id")
    )
    nodes = settle(
        deduplicated.withColumn("node", F.monotonically_increasing_id()), "vectors"
    )
    schema = "family long, hash long, node long, copies long, vector array<float>"
    probes = settle(
        map_batches(
            _sample_nodes(nodes, index.audit_size),
            partial(_generate_probes, min_cosine),
            schema,
        ),
        "probes",
    )
    nodes_with_probes = nodes.select(*probes.columns).union(probes)

    for _ in range(index.attempts):
        assignments = assign_overlapping_shards(
            nodes_with_probes, min_cosine, index.overlap, index.shard_size, index.fanout
        )
        assignments = settle(assignments, "shards")
        matches = _find_links(nodes_with_probes, assignments, min_cosine, index)
        link_counts = matches.groupBy("node").agg(F.sum("links").alias("links"))
        recall = _estimate_recall(
            nodes.select(*probes.columns),
            probes,
            assignments,
            link_counts,
            min_cosine,
            index.audit_size,
        )
        if recall is None or recall >= index.min_recall:
            break
        index = replace(index, overlap=2 * index.overlap, beam=2 * index.beam)
    else:
        raise RuntimeError(f"The search found only {recall:.0%} of the audited links")

    roots = connected_components(
        matches.selectExpr(
            "least(node, joined) AS low", "greatest(node, joined) AS high"
        )
    )
    with_roots = (
        nodes.drop("vector")
        .join(roots, "node", "left")
        .withColumn("root", F.coalesce("root", "node"))
    )
    components = lookup(
        with_roots, with_roots.groupBy("root").agg(F.min("id").alias("lowest")), "root"
    ).join(link_counts, "node", "left")
    results = components.selectExpr(
        *join_keys, "lowest", "coalesce(links, 0) + copies - 1 AS links"
    )

    def build_result(match: Column) -> Column:
        component_id = F.coalesce(match["lowest"], F.col(id_col))
        return F.struct(
            F.coalesce(match["links"], F.lit(0)).alias("n_links"),
            component_id.alias("component_id"),
            component_id.eqNullSafe(F.col(id_col)).alias("kept"),
            F.lit(recall).alias("audited_recall"),
        )

    return with_lookup(vectors, join_keys, results, build_result)


def _find_links(
    nodes: DataFrame, assignments: DataFrame, min_cosine: float, index: GraphIndexConfig
) -> DataFrame:
    """Return one row per search task and linked `node`, with its `links` count and a `joined` node in its component."""
    points = nodes.select("node", "hash", "copies", "vector")
    build_fn = partial(_build_graph, index)
    adjacency = map_groups(
        build_fn,
        "node long, neighbors array<long>",
        ["cell", "part"],
        assignments.join(points, "node"),
    )
    merged_adjacency = adjacency.groupBy("node").agg(
        F.array_distinct(F.flatten(F.collect_list("neighbors"))).alias("neighbors")
    )
    cells = assignments.groupBy("node").agg(F.collect_list("cell").alias("cells"))
    # Query each part of a cell with its own nodes and those of all later parts, skipping pairs within a clique.
    search_rows = (
        assignments.join(points, "node")
        .join(merged_adjacency, "node")
        .join(cells, "node")
    )
    earlier_parts = "if(first_part > 0, sequence(0, first_part - 1), array())"
    later_parts = (
        "if(last_part + 1 < parts, sequence(last_part + 1, parts - 1), array())"
    )
    paired_parts = f"explode(if(clique IS NULL, sequence(0, parts - 1), concat({earlier_parts}, {later_parts})))"
    search_rows = search_rows.withColumn("other", F.expr(paired_parts))
    search_rows = search_rows.selectExpr(
        "*", "least(part, other) AS host", "greatest(part, other) AS guest"
    )
    search_fn = partial(_search_shard, min_cosine, index)
    matches = map_groups(
        search_fn,
        "node long, links long, joined long",
        ["cell", "host", "guest"],
        search_rows,
    )
    return settle(matches.union(_count_clique_links(assignments, nodes)), "links")


def _count_clique_links(assignments: DataFrame, nodes: DataFrame) -> DataFrame:
    clique_members = assignments.filter("cell = clique").join(nodes, "node")
    totals = clique_members.groupBy("clique").agg(
        F.sum("copies").alias("total"), F.min("node").alias("joined")
    )
    return lookup(clique_members, totals, "clique").selectExpr(
        "node", "total - copies", "joined"
    )


def _build_graph(index: GraphIndexConfig, shard: pa.Table) -> list:
    shard = shard.sort_by("hash")
    nodes = shard["node"].to_numpy()
    points = normalize_vectors(shard["vector"]).astype(np.float32)
    return [
        nodes,
        [
            nodes[row[row >= 0]]
            for row in flat_graph.build_graph(
                points, index.degree, index.beam, index.alpha
            )
        ],
    ]


def _search_shard(min_cosine: float, index: GraphIndexConfig, rows: pa.Table) -> list:
    rows = rows.sort_by([("part", "ascending"), ("hash", "ascending")]).combine_chunks()
    num_indexed = pc.sum(pc.equal(rows["part"], rows["host"])).as_py()
    query_start = len(rows) - pc.sum(pc.equal(rows["part"], rows["guest"])).as_py()
    if not num_indexed or query_start == len(rows):
        return [[]] * 3
    points_f64 = normalize_vectors(rows["vector"])
    points = points_f64.astype(np.float32)
    graph = _build_adjacency(rows[:num_indexed])
    search_threshold = min_cosine - _SEARCH_MARGIN
    queries, hits = flat_graph.range_search(
        points[:num_indexed], graph, points[query_start:], search_threshold, index.beam
    )
    left, right, _ = count_distinct_pairs(
        np.minimum(queries + query_start, hits), np.maximum(queries + query_start, hits)
    )
    is_new = (left != right) & ~_is_pair_in_earlier_cell(
        rows, left, right, index.overlap
    )
    left, right = left[is_new], right[is_new]
    verified = (
        flat_graph.paired_dot_products(points_f64, left, points_f64, right)
        >= min_cosine
    )
    left, right = (
        np.r_[left[verified], right[verified]],
        np.r_[right[verified], left[verified]],
    )
    nodes = rows["node"].to_numpy()
    copies = rows["copies"].to_numpy()
    link_counts = np.bincount(left, copies[right], len(rows)).astype(np.int64)
    non_probe = np.minimum(copies[left], copies[right]) > 0
    has_links = link_counts > 0
    return [
        nodes[has_links],
        link_counts[has_links],
        nodes[_label_components(len(rows), left[non_probe], right[non_probe])][
            has_links
        ],
    ]


def _build_adjacency(shard: pa.Table) -> np.ndarray:
    """Build a padded adjacency array from the merged neighbor lists, dropping edges that leave the shard."""
    sources = pc.list_parent_indices(shard["neighbors"]).to_numpy()
    targets = (
        pc.index_in(pc.list_flatten(shard["neighbors"]), shard["node"])
        .fill_null(-1)
        .to_numpy()
    )
    return flat_graph.to_padded_adjacency(
        sources[targets >= 0], targets[targets >= 0], len(shard)
    )


def _is_pair_in_earlier_cell(
    rows: pa.Table, left: np.ndarray, right: np.ndarray, overlap: int
) -> np.ndarray:
    """Return a mask of pairs that also share a lower-numbered cell, so each pair is counted only in its lowest cell."""
    cell = rows["cell"][0].as_py()
    cells = np.array(
        [
            node_cells + [cell] * (overlap - len(node_cells))
            for node_cells in rows["cells"].to_pylist()
        ]
    ).T
    mask = np.zeros(len(left), bool)
    for column in cells:
        left_cells = column[left]
        for other_column in cells:
            mask |= (left_cells < cell) & (left_cells == other_column[right])
    return mask


def _label_components(
    num_nodes: int, sources: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    labels = np.arange(num_nodes)
    while (labels[sources] != labels[targets]).any():
        np.minimum.at(labels, sources, labels[targets])
        labels = labels[labels]
    return labels


def _sample_nodes(nodes: DataFrame, count: int) -> DataFrame:
    return nodes.orderBy("hash", "family").limit(count)


def _generate_probes(
    min_cosine: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[list]:
    """Generate one synthetic neighbor per node at the threshold, in a seeded random direction and with `copies` = 0."""
    cosine = min(min_cosine + _PROBE_MARGIN, 1.0)
    for batch in batches:
        probes = []
        for row, seed in enumerate(batch["hash"].to_pylist()):
            [point] = normalize_vectors(batch["vector"][row : row + 1])
            orthogonal = np.random.default_rng(abs(seed)).normal(size=len(point))
            orthogonal -= (orthogonal @ point) * point
            probes.append(
                (
                    cosine * point
                    + math.sqrt(1 - cosine**2)
                    * orthogonal
                    / (np.linalg.norm(orthogonal) or 1)
                ).tolist()
            )
        yield [
            batch["family"],
            ~batch["hash"].to_numpy(),
            ~batch["node"].to_numpy(),
            [0] * len(batch),
            probes,
        ]


def _estimate_recall(
    nodes: DataFrame,
    probes: DataFrame,
    assignments: DataFrame,
    link_counts: DataFrame,
    min_cosine: float,
    size: int,
) -> float | None:
    """Return the mean link recall of the sampled clique nodes or non-clique nodes, whichever is lower."""
    clique_nodes = assignments.filter("cell = clique").selectExpr(
        "node", "true AS in_clique"
    )
    clique_sample, non_clique_sample = (
        _sample_nodes(nodes.join(clique_nodes, "node", how), size)
        for how in ("left_semi", "left_anti")
    )
    sample = (
        probes.unionByName(clique_sample)
        .unionByName(non_clique_sample)
        .toArrow()
        .combine_chunks()
    )
    partial_counts = map_batches(
        nodes,
        partial(_count_exact_links, sample, min_cosine),
        "node long, expected long",
    )
    expected = partial_counts.groupBy("node").agg(F.sum("expected").alias("expected"))
    audited = expected.join(link_counts, "node", "left").join(
        clique_nodes, "node", "left"
    )
    recalls = audited.groupBy("in_clique").agg(
        F.expr("avg(coalesce(links, 0) / expected) AS recall")
    )
    return min((row.recall for row in recalls.collect()), default=None)


def _count_exact_links(
    sample: pa.Table, min_cosine: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[list]:
    samples_by_key = {
        key: sample.filter(pc.field("family") == key)
        for key in set(sample["family"].to_pylist())
    }
    for batch in batches:
        for rows in pa.table(batch).to_batches(_AUDIT_BATCH_ROWS):
            for blocking_key in samples_by_key.keys() & rows["family"].to_pylist():
                candidates = rows.filter(pc.equal(rows["family"], blocking_key))
                points = normalize_vectors(candidates["vector"])
                for sample_batch in samples_by_key[blocking_key].to_batches(
                    _AUDIT_BATCH_ROWS
                ):
                    nodes = sample_batch["node"].to_numpy()
                    is_similar = (
                        normalize_vectors(sample_batch["vector"]) @ points.T
                        >= min_cosine
                    )
                    counts = (
                        is_similar & (nodes[:, None] != candidates["node"].to_numpy())
                    ) @ candidates["copies"].to_numpy()
                    yield [nodes[counts > 0], counts[counts > 0]]
