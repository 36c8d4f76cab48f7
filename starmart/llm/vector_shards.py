"""Partition vectors into overlapping clusters of bounded size using hierarchical k-means."""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.flat_graph import fit_centroids
from starmart.llm.frames import deterministic_rand, map_groups, settle
from starmart.operators.joins import lookup
from starmart.session import get_shuffle_partitions

# Approximate sample size per centroid when fitting a cell. All of the cell's vectors are then assigned.
_SAMPLES_PER_CENTER = 128
# A cell's vectors are assigned in blocks spread over all partitions. Its centroids are replicated to each block.
_MIN_BLOCK_ROWS, _MAX_BLOCK_ROWS = 64, 8192
_ROUNDING_TOLERANCE = 1e-9


def assign_overlapping_shards(
    nodes: DataFrame, min_cosine: float, overlap: int, shard_size: int, fanout: int
) -> DataFrame:
    """Assign each `node` to its `overlap` nearest cells within its `family`, and split each cell into shards.

    A family that fits in one shard is a single `cell`. Larger ones are split into at most `fanout` cells per level,
    but never between centroids within the `min_cosine` threshold. A dense cluster therefore stays in one cell, which is
    hash-partitioned into `parts` shards, numbered by `part`. The core of such a cluster is a `clique`, which occupies
    `first_part` to `last_part`. Nodes with zero `copies` are assigned like the others but do not affect the centroids.
    """
    members = nodes.selectExpr("node", "family AS cell", "-1D AS closeness")
    max_cell_size = members.groupBy("cell").count().agg(F.max("count")).first()[0] or 0
    # Cluster sizes are uneven, so target a size well below the limit.
    target_size = 0.6 * shard_size
    num_levels = (
        math.ceil(math.log(max_cell_size * overlap / target_size, fanout))
        if max_cell_size > shard_size
        else 0
    )
    for level in range(num_levels):
        num_centers_sql = f"int(least(ceil(count * {1 if level else overlap} / {target_size}), {fanout})) AS centers"
        with_sizes = lookup(
            members,
            members.groupBy("cell").count().selectExpr("*", num_centers_sql),
            "cell",
        )
        within_limit = with_sizes.filter(f"count <= {shard_size}").select(
            *members.columns
        )
        candidates = within_limit.union(
            _split(
                with_sizes.filter(f"count > {shard_size}").join(nodes, "node"),
                min_cosine,
                overlap,
            )
        )
        ranked = candidates.selectExpr(
            "*",
            "row_number() OVER (PARTITION BY node ORDER BY closeness DESC, cell) AS rank",
        )
        members = settle(ranked.filter(f"rank <= {overlap}").drop("rank"), "cells")
    members = members.join(
        _find_cliques(members, min_cosine, shard_size // 2), "node", "left"
    )
    shard_counts = members.groupBy("cell", "clique").agg(
        F.expr(f"int(ceil(count(*) / {shard_size})) AS own_parts")
    )
    shard_ranges = shard_counts.selectExpr(
        "struct(cell, clique) AS group",
        "own_parts",
        "int(sum(own_parts) OVER (PARTITION BY cell ORDER BY clique)) - own_parts AS first_part",
        "int(sum(own_parts) OVER (PARTITION BY cell)) AS parts",
    )
    return lookup(
        members.withColumn("group", F.struct("cell", "clique")), shard_ranges, "group"
    ).selectExpr(
        *("node", "cell", "clique", "parts", "first_part"),
        "first_part + own_parts - 1 AS last_part",
        "first_part + int(pmod(xxhash64(node), own_parts)) AS part",
    )


def normalize_vectors(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length lists to a float64 matrix and L2-normalize its rows, avoiding overflow."""
    matrix = (
        pc.list_flatten(vectors).to_numpy().astype(np.float64).reshape(len(vectors), -1)
    )
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _find_cliques(members: DataFrame, min_cosine: float, min_size: int) -> DataFrame:
    """Find large sets of nodes within half the threshold angle of one centroid.

    By the triangle inequality, every pair in such a set meets `min_cosine`.
    """
    core_members = members.filter(
        F.col("closeness") >= math.sqrt((1 + min_cosine) / 2) + _ROUNDING_TOLERANCE
    )
    nearest = core_members.groupBy("node").agg(
        F.expr("max(struct(closeness, cell)).cell AS clique")
    )
    return lookup(
        nearest,
        nearest.groupBy("clique").count().filter(F.col("count") > min_size),
        "clique",
        "left_semi",
    )


def _split(members: DataFrame, min_cosine: float, overlap: int) -> DataFrame:
    num_partitions = get_shuffle_partitions(members.sparkSession)
    rows_per_block = f"least(greatest(count / {num_partitions}, {_MIN_BLOCK_ROWS}), {_MAX_BLOCK_ROWS})"
    members = members.withColumn("blocks", F.expr(f"ceil(count / {rows_per_block})"))
    sample = members.withColumn("draw", deterministic_rand("vector")).filter(
        f"draw * count < centers * {_SAMPLES_PER_CENTER}"
    )
    sample = sample.filter("copies > 0").select(
        "cell", "centers", "blocks", "draw", "vector"
    )
    fit_fn = partial(_fit_centers, min_cosine)
    centroids = map_groups(
        fit_fn,
        "cell long, blocks long, child int, center array<double>",
        ["cell"],
        sample,
    )
    block_centroids = centroids.selectExpr(
        "cell", "explode(sequence(0, blocks - 1)) AS block", "child", "center"
    )
    block_members = members.selectExpr(
        "cell", "pmod(xxhash64(node), blocks) AS block", "node", "vector"
    )
    schema = "node long, cell long, child int, closeness double"
    assignments = map_groups(
        partial(_assign_nearest_cells, overlap),
        schema,
        ["cell", "block"],
        block_members,
        block_centroids,
    )
    return assignments.selectExpr("node", "xxhash64(cell, child) AS cell", "closeness")


def _fit_centers(min_cosine: float, sample: pa.Table) -> list:
    centroids = fit_centroids(
        normalize_vectors(sample.sort_by("draw")["vector"]),
        sample["centers"][0].as_py(),
        min_cosine,
    )
    keys = (sample[name].to_numpy()[: len(centroids)] for name in ("cell", "blocks"))
    return [*keys, range(len(centroids)), list(centroids)]


def _assign_nearest_cells(overlap: int, members: pa.Table, children: pa.Table) -> list:
    if not len(members):
        return [[]] * 4
    if not len(children):
        return [
            members["node"].to_numpy(),
            members["cell"].to_numpy(),
            [0] * len(members),
            [-1.0] * len(members),
        ]
    similarities = (
        normalize_vectors(members["vector"])
        @ normalize_vectors(children.sort_by("child")["center"]).T
    )
    nearest = np.argsort(-similarities, axis=1, kind="stable")[:, :overlap]
    keys = (
        np.repeat(members[name].to_numpy(), nearest.shape[1])
        for name in ("node", "cell")
    )
    return [
        *keys,
        nearest.ravel(),
        np.take_along_axis(similarities, nearest, axis=1).ravel(),
    ]
