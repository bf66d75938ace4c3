"""Batched greedy beam search over a neighbour graph.

Within each graph block, a query keeps a beam of its highest-scoring visited nodes and expands
them best first until none is left unexpanded. Queries are hash-partitioned into buckets (lanes) of
bounded size, with one task per block and lane (a tile). Neither queries nor graph are broadcast.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.arrays import rank_in_run, mark_run_starts, unnest
from touchline.llm.neighbours.descent import NeighbourGraph
from touchline.llm.neighbours.shortlists import to_matrix
from touchline.operators.latest import top_per_key

# Every node also links to a few random nodes so the search can escape disconnected clusters.
_NUM_LONG_RANGE_LINKS = 2
_REQUESTS_PER_LANE = 20_000
_EXPANSION_BATCH_SIZE = 32


def search_graph(
    graph: NeighbourGraph, queries: DataFrame, beam_width: int, k: int | None = None
) -> DataFrame:
    """Run a beam search for each row of the materialised ``queries`` table.

    Reads ``owner`` (an integer), ``vector`` and ``start``. The search begins at random nodes, plus
    the node ``start`` if it is not null. Returns each ``owner`` with its top ``k`` ``nodes``
    (``beam_width`` by default) and their inner products as ``scores``, in descending score order.
    """
    k, block_size = k or beam_width, graph.block_size
    num_blocks = max(ceil(graph.size / block_size), 1)
    num_lanes = max(ceil(queries.count() / _REQUESTS_PER_LANE), 1)

    def search_tile(tile: pa.Table) -> pa.Table:
        block, tile_queries = (
            tile.filter(tile[name].is_valid()) for name in ("node", "owner")
        )
        return _search_block(block.sort_by("node"), tile_queries, beam_width, k)

    def replicate_to_tiles(
        df: DataFrame, first_tile_sql: str, step: int, num_copies: int
    ) -> DataFrame:
        tiles_sql = f"transform(sequence(0, {num_copies - 1}), copy -> int({first_tile_sql} + copy * {step}))"
        return df.withColumn("tile", F.explode(F.expr(tiles_sql)))

    nodes = graph.vectors.join(graph.links, "node")
    nodes = replicate_to_tiles(nodes, f"node DIV {block_size}", num_blocks, num_lanes)
    requests = queries.selectExpr("bigint(owner) AS owner", "vector AS sought", "start")
    requests = replicate_to_tiles(
        requests, f"pmod(xxhash64(owner), {num_lanes}) * {num_blocks}", 1, num_blocks
    )
    candidates = (
        nodes.unionByName(requests, allowMissingColumns=True)
        .repartitionById(num_blocks * num_lanes, "tile")
        .groupBy("tile")
        .applyInArrow(search_tile, "owner long, node long, score double")
    )
    return (
        top_per_key(candidates, ["owner"], ["score DESC", "node"], k, "place")
        .groupBy("owner")
        .agg(F.expr("sort_array(collect_list(struct(place, node, score))) AS best"))
        .selectExpr("owner", "best.node AS nodes", "best.score AS scores")
    )


def _search_block(
    block: pa.Table, queries: pa.Table, beam_width: int, k: int
) -> pa.Table:
    results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    if len(block) and len(queries):
        node_offset = block["node"][0].as_py()
        vectors = to_matrix(block["vector"])
        rng = np.random.default_rng(0)
        long_range_links = rng.integers(
            len(block), size=(len(block), _NUM_LONG_RANGE_LINKS), dtype=np.int32
        )
        links = np.hstack(
            [_build_link_matrix(block["links"], node_offset), long_range_links]
        )
        random_nodes = rng.permutation(len(block))[:beam_width]
        query_vectors = to_matrix(queries["sought"]).astype(np.float64)
        starts = queries["start"].fill_null(-1).to_numpy() - node_offset
        for owner, query, start in zip(
            queries["owner"].to_numpy(), query_vectors, starts
        ):
            entry_points = (
                np.append(random_nodes, start)
                if 0 <= start < len(block)
                else random_nodes
            )
            nodes, scores = _find_nearest_nodes(
                vectors, links, query, entry_points, beam_width, k
            )
            results.append((np.full(len(nodes), owner), nodes + node_offset, scores))
    return pa.table(
        [*map(np.concatenate, zip(*results))], names=["owner", "node", "score"]
    )


def _build_link_matrix(links: pa.ChunkedArray, node_offset: int) -> np.ndarray:
    """Convert adjacency lists to a matrix of block-local indices, padded with self-loops."""
    rows, targets = unnest(links)
    columns = rank_in_run(rows)
    matrix = np.tile(
        np.arange(len(links), dtype=np.int32)[:, None], columns.max(initial=0) + 1
    )
    matrix[rows, columns] = targets - node_offset
    return matrix


def _find_nearest_nodes(
    vectors: np.ndarray,
    links: np.ndarray,
    query: np.ndarray,
    entry_points: np.ndarray,
    beam_width: int,
    k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return one query's top ``k`` nodes and exact scores, by descending score, then node id.

    The search runs in the precision of ``vectors``. It is repeated in double precision if
    rounding error may have affected which nodes stayed in the beam.
    """
    # Scale the query so that inner products cannot overflow the component dtype.
    scaled_query = query / (2 * np.abs(query).sum() or 1)
    for dtype in dict.fromkeys([np.result_type(vectors, np.float32), query.dtype]):
        nodes = _beam_search(
            vectors, links, scaled_query.astype(dtype), entry_points, beam_width
        )
        beam_vectors = vectors.take(nodes, axis=0).astype(np.float64)
        scores = np.einsum("ij,j->i", beam_vectors, query)
        top_indices = np.lexsort((nodes, -scores))[:k]
        error_bound = (
            len(query)
            * np.finfo(dtype).eps
            * (np.abs(beam_vectors) @ np.abs(query)).max()
        )
        if scores[top_indices[-1]] - scores.min() > 2 * error_bound:
            break
    return nodes[top_indices], scores[top_indices]


def _beam_search(
    vectors: np.ndarray,
    links: np.ndarray,
    query: np.ndarray,
    frontier: np.ndarray,
    beam_width: int,
) -> np.ndarray:
    """Run beam search for one query and return the nodes in the final beam."""
    is_unvisited, is_unexpanded = np.ones((2, len(vectors)), bool)
    nodes = np.empty(0, np.int64)
    scores = np.empty(0, query.dtype)
    threshold = -np.inf
    while len(frontier):
        candidates = np.sort(frontier.compress(is_unvisited.take(frontier)))
        candidates = candidates.compress(mark_run_starts(candidates)).astype(np.int64)
        is_unvisited[candidates] = False
        candidate_scores = vectors.take(candidates, axis=0) @ query
        accepted_indices = (candidate_scores >= threshold).nonzero()
        nodes = np.concatenate([nodes, candidates[accepted_indices]])
        scores = np.concatenate([scores, candidate_scores[accepted_indices]])
        order = (-scores).argsort()
        if len(order) > beam_width:
            threshold = scores[order[beam_width - 1]]
            if scores[order[beam_width]] == threshold:
                order = np.lexsort((nodes, -scores))
        nodes = nodes[order[:beam_width]]
        scores = scores[order[:beam_width]]
        nodes_to_expand = nodes[is_unexpanded[nodes]][:_EXPANSION_BATCH_SIZE]
        is_unexpanded[nodes_to_expand] = False
        frontier = links.take(nodes_to_expand, axis=0).ravel()
    return nodes
