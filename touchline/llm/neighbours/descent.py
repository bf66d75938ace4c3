"""Nearest-neighbour graph construction with NN-descent (Dong, Charikar and Li, 2011).

A neighbour of a neighbour is likely a neighbour. Each iteration scores all pairs of neighbours of
every node (the pivot) and keeps the pairs that improve a top-k list. Nodes are partitioned into
blocks of bounded size that are linked independently, so each vector is shuffled only once,
regardless of the number of links and iterations.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from touchline.llm.arrays import build_list_array, rank_in_run, mark_run_starts
from touchline.llm.neighbours.shortlists import top_k_indices, to_matrix
from touchline.scratch import stage

# Maximum number of vector components per block, which bounds task memory.
_BLOCK_COMPONENTS = 1 << 22
_MIN_BLOCK_NODES = 4096
# The first iteration assigns each node to two random neighbourhoods of about this size.
_INITIAL_NEIGHBOURHOOD_SIZE = 512
_MAX_PENDING_ENTRIES = 1 << 20


@dataclass(frozen=True)
class NeighbourGraph:
    """Materialised tables of each ``node``'s ``vector`` and its forward and reverse ``links``.

    A block is a range of ``block_size`` nodes. Links never cross block boundaries.
    """

    vectors: DataFrame
    links: DataFrame
    size: int
    block_size: int


class _Edges(NamedTuple):
    """Every node's top-k edges, sorted by source node (``owners``), then by descending score.

    ``is_fresh`` marks the edges added in the latest iteration.
    """

    owners: np.ndarray
    targets: np.ndarray
    scores: np.ndarray
    is_fresh: np.ndarray


class _Neighbourhoods(NamedTuple):
    """The neighbours of each pivot node, sorted by pivot."""

    pivots: np.ndarray
    members: np.ndarray
    is_fresh: np.ndarray


def build_graph(
    vectors: DataFrame,
    degree: int = 32,
    tolerance: float = 0.2,
    max_iterations: int = 30,
) -> NeighbourGraph:
    """Build a k-NN graph from a materialised table of ``node`` (0, 1, 2 ...) and ``vector``.

    All vectors must have the same length. Each node keeps ``degree`` neighbours. A block converges
    once the fraction of its edges replaced in an iteration is at most ``tolerance``.
    """
    num_nodes, dimension = vectors.selectExpr(
        "count(*)", "coalesce(max(size(vector)), 1)"
    ).first()
    parallelism = vectors.sparkSession.sparkContext.defaultParallelism
    num_blocks = parallelism * max(
        ceil(num_nodes * dimension / _BLOCK_COMPONENTS / parallelism), 1
    )
    block_size = max(ceil(num_nodes / num_blocks), _MIN_BLOCK_NODES)

    def build_block_links(block: pa.Table) -> pa.Table:
        block = block.sort_by("node")
        nodes = block["node"].to_numpy()
        points = to_matrix(block["vector"]).astype(np.float64)
        sources, targets = _descend(points, degree, tolerance, max_iterations)
        link_counts = np.bincount(sources, minlength=len(nodes))
        return pa.table(
            {"node": nodes, "links": build_list_array(nodes[targets], link_counts)}
        )

    links = (
        vectors.selectExpr("node", "vector", f"int(node DIV {block_size}) AS block")
        .repartitionById(max(ceil(num_nodes / block_size), 1), "block")
        .groupBy("block")
        .applyInArrow(build_block_links, "node long, links array<long>")
    )
    return NeighbourGraph(
        vectors.select("node", "vector"), stage(links), num_nodes, block_size
    )


def _descend(
    points: np.ndarray, degree: int, tolerance: float, max_iterations: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run NN-descent on ``points`` and return the sorted links as source and target indices."""
    num_nodes = len(points)
    empty = np.empty(0, np.int64)
    edges = _Edges(empty, empty, np.empty(0), np.empty(0, bool))
    neighbourhoods = _sample_neighbourhoods(num_nodes)
    for _ in range(max_iterations):
        edges = _join_neighbours(points, edges, neighbourhoods, degree)
        neighbourhoods = _build_undirected_neighbourhoods(edges, num_nodes, 2 * degree)
        if edges.is_fresh.sum() <= tolerance * num_nodes * degree:
            break
    forward_links = edges.owners * num_nodes + edges.targets
    undirected_links = neighbourhoods.pivots * num_nodes + neighbourhoods.members
    links = np.sort(np.concatenate([forward_links, undirected_links]))
    return np.divmod(links[mark_run_starts(links)], num_nodes)


def _sample_neighbourhoods(num_nodes: int) -> _Neighbourhoods:
    rng = np.random.default_rng(0)
    num_groups = num_nodes // _INITIAL_NEIGHBOURHOOD_SIZE + 1
    members = np.concatenate([rng.permutation(num_nodes), rng.permutation(num_nodes)])
    return _Neighbourhoods(
        np.arange(2 * num_nodes) * num_groups // num_nodes,
        members,
        np.ones(2 * num_nodes, bool),
    )


def _build_undirected_neighbourhoods(
    edges: _Edges, num_nodes: int, max_incoming: int
) -> _Neighbourhoods:
    """Collect each node's forward and reverse neighbours.

    A hub can be every node's neighbour, so only its top ``max_incoming`` incoming edges are used.
    """
    top_indices = top_k_indices(edges.targets, edges.owners, edges.scores, max_incoming)
    sources, targets, _, is_fresh = (column[top_indices] for column in edges)
    pairs = np.concatenate(
        [sources * num_nodes + targets, targets * num_nodes + sources]
    )
    # For mutual links, a fresh edge sorts first so that it survives deduplication.
    pairs, is_old = np.divmod(np.sort(2 * pairs + np.tile(~is_fresh, 2)), 2)
    is_first = mark_run_starts(pairs)
    return _Neighbourhoods(
        *np.divmod(pairs[is_first], num_nodes), is_old[is_first] == 0
    )


def _join_neighbours(
    points: np.ndarray, edges: _Edges, neighbourhoods: _Neighbourhoods, degree: int
) -> _Edges:
    """Update each node's top-k list with neighbours of neighbours that beat its k-th score."""
    thresholds = np.full(len(points), -np.inf)

    def merge_top_k(edge_batches: list[_Edges]) -> _Edges:
        candidates = _Edges(*map(np.concatenate, zip(*edge_batches)))
        top_indices = top_k_indices(
            candidates.owners, candidates.targets, candidates.scores, degree
        )
        return _Edges(*(column[top_indices] for column in candidates))

    def update_thresholds(top_edges: _Edges) -> None:
        is_kth = rank_in_run(top_edges.owners) == degree - 1
        thresholds[top_edges.owners[is_kth]] = top_edges.scores[is_kth]

    update_thresholds(edges)
    edge_batches, num_pending = [
        edges._replace(is_fresh=np.zeros_like(edges.is_fresh))
    ], 0
    split_indices = np.flatnonzero(mark_run_starts(neighbourhoods.pivots))[1:]
    for members, is_fresh in zip(
        np.split(neighbourhoods.members, split_indices),
        np.split(neighbourhoods.is_fresh, split_indices),
    ):
        if not is_fresh.any():
            continue
        member_points = points.take(members, axis=0)
        scores = member_points @ member_points.T
        np.fill_diagonal(scores, -np.inf)
        # Skip pairs of old members, which were already compared in an earlier iteration.
        is_improvement = (scores > thresholds[members, None]) & (
            is_fresh[:, None] | is_fresh
        )
        if len(members) > 3 * degree:
            is_improvement &= (
                scores >= np.partition(scores, -degree, axis=1)[:, -degree, None]
            )
        rows, cols = np.divmod(np.flatnonzero(is_improvement), len(members))
        edge_batches.append(
            _Edges(
                members[rows],
                members[cols],
                scores[rows, cols],
                np.ones(len(rows), bool),
            )
        )
        num_pending += len(rows)
        if num_pending > _MAX_PENDING_ENTRIES:
            edge_batches, num_pending = [merge_top_k(edge_batches)], 0
            update_thresholds(edge_batches[0])
    return merge_top_k(edge_batches)
