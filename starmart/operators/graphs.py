"""Algorithms on undirected graphs, represented as an edge list with node columns `low` and `high`."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.joins import lookup
from starmart.sources.scratch import materialize

_LINKS_PER_SLICE = 100_000
_EDGES_PER_PARTITION = 2_000_000
_CHECKPOINT_INTERVAL = 5


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return each `node` with the smallest node in its component as `root`. Root nodes themselves are omitted.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce
    and Beyond" (2014). The number of iterations is logarithmic in path length, the number of edges
    never grows, and no node's adjacency list is collected in one place.
    """
    edges_df = materialize(
        edges_df.select("low", "high").filter("low != high").distinct(), "edges"
    )
    while not _is_star_forest(edges_df):
        edges_df = materialize(_small_star(_large_star(edges_df)), "edges")
    return edges_df.selectExpr("high AS node", "low AS root")


def page_rank(
    edges_df: DataFrame, weight: str, damping: float, iterations: int
) -> DataFrame:
    """Return each `node` with its degree (`neighbors`) and weighted PageRank `score` after `iterations` steps.

    Edges are partitioned once and cached, so only the scores are shuffled. To handle skew, a high-degree node's
    edges are salted into slices, and its score is replicated to each slice.
    """
    directed_df = _symmetrize_edges(
        materialize(edges_df.select("low", "high", weight), "edges"), weight
    )
    degrees_df = directed_df.groupBy("node").agg(
        F.count("*").alias("neighbors"), F.sum(weight).alias("strength")
    )
    nodes_df = materialize(
        degrees_df.selectExpr(
            "*", f"int(ceil(neighbors / {_LINKS_PER_SLICE})) AS slices"
        ),
        "nodes",
    )
    node_count, link_count = nodes_df.selectExpr("count(*)", "sum(neighbors)").first()
    if not node_count:
        return nodes_df.selectExpr("node", "neighbors", "0D AS score")
    num_partitions = max(
        edges_df.sparkSession.sparkContext.defaultParallelism,
        link_count // _EDGES_PER_PARTITION,
    )
    links_df = (
        _build_weighted_edges(directed_df, nodes_df, weight)
        .repartition(num_partitions, "node", "slice")
        .persist()
    )
    scores_df = nodes_df.selectExpr("node", "slices", f"1D / {node_count} AS score")
    new_score = F.expr(
        f"(1D - {damping}D) / {node_count} + {damping}D * sum(score * share) AS score"
    )
    try:
        for remaining in reversed(range(iterations)):
            salted_scores_df = scores_df.selectExpr(
                "node", "explode(sequence(0, slices - 1)) AS slice", "score"
            )
            contributions_df = links_df.join(
                salted_scores_df.hint("shuffle_hash"), ["node", "slice"]
            )
            scores_df = (
                contributions_df.groupBy("neighbor", "neighbor_slices")
                .agg(new_score)
                .toDF(*scores_df.columns)
            )
            if remaining % _CHECKPOINT_INTERVAL == 0:
                scores_df = materialize(scores_df, "scores")
    finally:
        links_df.unpersist()
    return nodes_df.join(scores_df, "node").select("node", "neighbors", "score")


def _symmetrize_edges(edges_df: DataFrame, *extra_cols: str) -> DataFrame:
    return edges_df.selectExpr(
        "stack(2, low, high, high, low) AS (node, neighbor)", *extra_cols
    )


def _build_weighted_edges(
    directed_df: DataFrame, nodes_df: DataFrame, weight: str
) -> DataFrame:
    targets_df = nodes_df.selectExpr("node AS neighbor", "slices AS neighbor_slices")
    return lookup(
        lookup(directed_df, nodes_df, "node"), targets_df, "neighbor"
    ).selectExpr(
        "node",
        "int(pmod(xxhash64(neighbor), slices)) AS slice",
        "neighbor",
        "neighbor_slices",
        f"{weight} / strength AS share",
    )


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbors to the minimum of the node and its neighbors."""
    min_neighbors_df = edges_df.groupBy("high").agg(F.min("low")).toDF("low", "lowest")
    return lookup(edges_df, min_neighbors_df, "low", "left").selectExpr(
        "coalesce(lowest, low) AS low", "high"
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to the minimum among them."""
    min_neighbors_df = edges_df.groupBy("high").agg(F.min("low").alias("lowest"))
    new_edges_df = lookup(edges_df, min_neighbors_df, "high").selectExpr(
        "lowest", "if(low = lowest, high, low)"
    )
    return new_edges_df.toDF("low", "high").distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    nodes_df = (
        _symmetrize_edges(edges_df)
        .groupBy("node")
        .agg(F.expr("min(neighbor) AS lowest"), F.expr("count(*) AS degree"))
    )
    return nodes_df.filter("lowest < node AND degree > 1").isEmpty()
