"""A robust-pruned proximity graph over one shard of unit vectors (Vamana; Subramanya et al., 2019).

The graph is stored as an adjacency matrix with one row per point, padded with -1. Search and pruning are vectorized.
"""

from __future__ import annotations

import numpy as np

from starmart.llm.arrays import (
    Postings,
    bounded_slices,
    count_distinct_pairs,
    sizes_to_offsets,
)

_POINTS_PER_BATCH = 256
_ELEMENTS_PER_BATCH = 1 << 20
_NUM_ENTRY_POINTS = 8
_KMEANS_ITERATIONS = 6


def build_graph(points: np.ndarray, degree: int, beam: int, alpha: float) -> np.ndarray:
    """Build the graph in growing batches: search for each new point, prune its candidates, and add reverse edges."""
    neighbors = np.full((len(points), degree), -1)
    num_inserted = 1
    while num_inserted < len(points):
        new_ids = np.arange(
            num_inserted,
            min(num_inserted + min(num_inserted, _POINTS_PER_BATCH), len(points)),
        )
        nearest_ids, _ = greedy_search(
            points,
            neighbors,
            find_medoids(points[:num_inserted]),
            points[new_ids],
            beam,
        )
        neighbors[new_ids] = robust_prune(points, new_ids, nearest_ids, degree, alpha)
        sources, slots = np.nonzero(neighbors[new_ids] >= 0)
        incoming = to_padded_adjacency(
            neighbors[new_ids][sources, slots], new_ids[sources], num_inserted
        )
        targets = np.flatnonzero(incoming[:, 0] >= 0)
        # Batch points with similar numbers of new incoming edges to minimize padding during pruning.
        targets = targets[
            np.argsort((incoming[targets] >= 0).sum(axis=1), kind="stable")
        ]
        for start in range(0, len(targets), _POINTS_PER_BATCH // 4):
            batch = targets[start : start + _POINTS_PER_BATCH // 4]
            candidates = np.hstack(
                [neighbors[batch], incoming[batch, : (incoming[batch[-1]] >= 0).sum()]]
            )
            neighbors[batch] = robust_prune(points, batch, candidates, degree, alpha)
        num_inserted += len(new_ids)
    return neighbors


def robust_prune(
    points: np.ndarray,
    node_ids: np.ndarray,
    candidates: np.ndarray,
    degree: int,
    alpha: float,
) -> np.ndarray:
    """Select each node's neighbors, nearest first, skipping candidates `alpha` times closer to a selected neighbor.

    Candidates closer to the node than to any selected neighbor take priority, so edges point in diverse directions.
    """
    vectors = points[candidates]
    rows = np.arange(len(node_ids))
    node_dist = _cosine_to_distance((vectors @ points[node_ids, :, None])[:, :, 0])
    pairwise_dist = _cosine_to_distance(vectors @ vectors.transpose(0, 2, 1))
    selected_dist = np.where(candidates >= 0, np.inf, 0)
    selected = np.full((len(node_ids), degree), -1)
    for slot in range(degree):
        priority = np.where(
            alpha * selected_dist > node_dist,
            node_dist + 2 * (selected_dist <= node_dist),
            np.inf,
        )
        best = priority.argmin(axis=1)
        selected[:, slot] = np.where(
            np.isfinite(priority[rows, best]), candidates[rows, best], -1
        )
        selected_dist = np.minimum(selected_dist, pairwise_dist[rows, best])
        selected_dist[rows, best] = 0
    return selected


def greedy_search(
    points: np.ndarray,
    neighbors: np.ndarray,
    entry_points: np.ndarray,
    queries: np.ndarray,
    beam: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each query's top `beam` points and its cosine similarity to every point (NaN if not visited)."""
    visited = np.full((len(queries), len(points)), np.nan, np.float32)
    best = np.full((len(queries), beam), -1)
    scores = np.full(best.shape, -np.inf, np.float32)
    unexpanded = np.zeros(best.shape, bool)
    active = np.arange(len(queries))
    frontier = np.tile(entry_points, (len(queries), 1))
    while len(active):
        is_new = (frontier >= 0) & np.isnan(visited[active[:, None], frontier])
        query_idx = active[np.nonzero(is_new)[0]]
        cosines = np.full(frontier.shape, -np.inf, np.float32)
        cosines[is_new] = visited[query_idx, frontier[is_new]] = paired_dot_products(
            queries, query_idx, points, frontier[is_new]
        )
        top_idx = np.argpartition(
            -np.hstack([scores[active], cosines]), beam - 1, axis=1
        )[:, :beam]
        for state, updates in (
            (best, np.where(is_new, frontier, -1)),
            (scores, cosines),
            (unexpanded, is_new),
        ):
            state[active] = np.take_along_axis(
                np.hstack([state[active], updates]), top_idx, axis=1
            )
        active = active[unexpanded[active].any(axis=1)]
        slots = np.where(unexpanded[active], scores[active], -np.inf).argmax(axis=1)
        unexpanded[active, slots] = False
        frontier = neighbors[best[active, slots]]
    return best, visited


def range_search(
    points: np.ndarray,
    neighbors: np.ndarray,
    queries: np.ndarray,
    min_cosine: float,
    beam: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the query and point indices of each hit with a cosine similarity of at least `min_cosine`.

    A greedy search from the medoids finds the initial hits. These are expanded breadth-first along edges in both
    directions until no new hits are found, so the beam width does not limit the number of results.
    """
    entry_points = find_medoids(points)
    all_ids = np.arange(len(points))
    sources = np.nonzero(neighbors >= 0)[0]
    targets = neighbors[neighbors >= 0]
    edges = Postings(
        *count_distinct_pairs(
            np.r_[sources, targets, all_ids], np.r_[targets, sources, all_ids]
        )
    )
    hits = []
    for start in range(0, len(queries), _POINTS_PER_BATCH):
        batch = queries[start : start + _POINTS_PER_BATCH]
        _, visited = greedy_search(points, neighbors, entry_points, batch, beam)
        query_idx, frontier = np.nonzero(visited >= min_cosine)
        while len(frontier):
            reached = np.zeros(visited.shape, bool)
            for chunk in bounded_slices(edges.sizes[frontier], _ELEMENTS_PER_BATCH):
                frontier_idx, neighbor_ids, _ = edges.entries(frontier[chunk])
                reached[query_idx[chunk][frontier_idx], neighbor_ids] = True
            query_idx, frontier = np.nonzero(reached & np.isnan(visited))
            visited[query_idx, frontier] = cosines = paired_dot_products(
                batch, query_idx, points, frontier
            )
            query_idx = query_idx[cosines >= min_cosine]
            frontier = frontier[cosines >= min_cosine]
        hits.append(visited >= min_cosine)
    return np.nonzero(np.vstack(hits))


def fit_centroids(
    points: np.ndarray, max_clusters: int, max_cosine: float = 1.0
) -> np.ndarray:
    """Fit up to `max_clusters` unit centroids by spherical k-means, using seeds less similar than `max_cosine`."""
    seeds, seed_similarity = [0], points @ points[0]
    while (
        len(seeds) < min(max_clusters, len(points))
        and seed_similarity.min() < max_cosine
    ):
        seeds.append(int(seed_similarity.argmin()))
        seed_similarity = np.maximum(seed_similarity, points @ points[seeds[-1]])
    centroids = points[seeds]
    for _ in range(_KMEANS_ITERATIONS):
        sums = (
            np.eye(len(seeds), dtype=points.dtype)[
                (points @ centroids.T).argmax(axis=1)
            ].T
            @ points
        )
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centroids = np.divide(sums, norms, out=centroids, where=norms > 0)
    return centroids


def find_medoids(points: np.ndarray) -> np.ndarray:
    """Return the index of the point nearest each centroid. Using several keeps a search from stalling in one cluster."""
    return np.unique(
        (points @ fit_centroids(points, _NUM_ENTRY_POINTS).T).argmax(axis=0)
    )


def paired_dot_products(
    left: np.ndarray, left_rows: np.ndarray, right: np.ndarray, right_rows: np.ndarray
) -> np.ndarray:
    """Compute the dot product of `left[left_rows[i]]` and `right[right_rows[i]]` for each `i`."""
    products = np.empty(len(left_rows), left.dtype)
    batch_size = _ELEMENTS_PER_BATCH // 8 // left.shape[1] + 1
    for start in range(0, len(left_rows), batch_size):
        batch = slice(start, start + batch_size)
        products[batch] = np.einsum(
            "ij,ij->i", left[left_rows[batch]], right[right_rows[batch]]
        )
    return products


def to_padded_adjacency(
    sources: np.ndarray, targets: np.ndarray, num_points: int
) -> np.ndarray:
    """Convert an edge list to a padded adjacency matrix with `num_points` rows."""
    sources, targets, _ = count_distinct_pairs(sources, targets)
    degrees = np.bincount(sources, minlength=num_points)
    neighbors = np.full((num_points, max(degrees.max(), 1)), -1)
    neighbors[sources, np.arange(len(sources)) - sizes_to_offsets(degrees)[sources]] = (
        targets
    )
    return neighbors


def _cosine_to_distance(cosines: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))
