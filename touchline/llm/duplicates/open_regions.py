"""Exact search of open regions: those that span several components after neighbour matching.

Most open regions come from boilerplate shared by many documents. Those documents are pruned
without generating pairs: a set can link to another component only if nearly all of its shingles
also occur outside its own. The remaining candidates are compared in tiles of bounded size, which
emit only the links that merge two components.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.arrays import mark_run_starts, unnest
from touchline.llm.duplicates.groups import (
    LINKS_SCHEMA,
    find_connected_components,
    build_links_table,
)
from touchline.operators.joins import skew_join
from touchline.scratch import stage

# A tile holds two chunks. A set's weight is its shingle count plus a fixed overhead, which also
# bounds the number of sets per chunk.
_CHUNK_WEIGHT = 400_000
_SET_WEIGHT = 400


def find_remaining_links(
    entries: DataFrame,
    shingle_sets: DataFrame,
    components: DataFrame,
    threshold_pct: int,
) -> DataFrame:
    """Find links that merge ``components`` with similar sets in the same region of ``entries``."""
    members = entries.join(components, "node", "left").selectExpr(
        "region", "node", "coalesce(component, node) AS component"
    )
    open_members = stage(_filter_open_regions(members))
    candidate_nodes = _filter_by_shingle_overlap(
        _with_shingle_sets(open_members, shingle_sets), threshold_pct
    )
    open_members = stage(
        _filter_open_regions(
            stage(open_members.join(candidate_nodes, "node", "left_semi"))
        )
    )
    if open_members.isEmpty():
        return open_members.selectExpr("node", "first_node AS partner")

    # Merge overlapping regions into one area to avoid repeating comparisons across trees.
    areas = find_connected_components(
        open_members.selectExpr("node", "first_node AS partner").distinct()
    )
    candidates = _with_shingle_sets(open_members, shingle_sets).join(
        areas.toDF("node", "area"), "node"
    )
    weight = F.size("shingles") + _SET_WEIGHT

    def search_tile(tile: pa.Table) -> pa.Table:
        return _find_links_in_tile(tile, threshold_pct)

    tiles = _assign_tiles(stage(candidates.withColumn("weight", weight)))
    return tiles.groupBy("area", "low", "high").applyInArrow(search_tile, LINKS_SCHEMA)


def _filter_open_regions(members: DataFrame) -> DataFrame:
    members = members.select("region", "node", "component")
    regions = members.groupBy("region").agg(
        F.expr("min(node) AS first_node"),
        F.expr("min(component) != max(component) AS is_open"),
    )
    return skew_join(
        members, regions.filter("is_open").drop("is_open"), ["region"], "inner"
    )


def _with_shingle_sets(members: DataFrame, shingle_sets: DataFrame) -> DataFrame:
    return shingle_sets.join(members.select("node", "component").distinct(), "node")


def _filter_by_shingle_overlap(
    shingle_sets: DataFrame, threshold_pct: int
) -> DataFrame:
    """Keep nodes with at least ``threshold_pct`` percent of their shingles in other components."""
    node_shingles = shingle_sets.selectExpr(
        "node", "component", "size(shingles) AS n", "explode(shingles) AS shingle"
    )
    shingle_flags = node_shingles.groupBy("shingle").agg(
        F.expr("min(component) != max(component) AS is_shared")
    )
    return (
        skew_join(
            node_shingles.drop("component"),
            shingle_flags.filter("is_shared"),
            ["shingle"],
            "left_semi",
        )
        .groupBy("node", "n")
        .count()
        .filter(f"100 * count >= {threshold_pct}L * n")
        .select("node")
    )


def _assign_tiles(candidates: DataFrame) -> DataFrame:
    """Hash each set to a ``chunk`` and replicate it to that chunk's tiles (``low``, ``high``).

    The highest-weight component in an area gets the last chunks. These are never paired with each
    other, so a large cluster of near duplicates with a few outliers takes linear work.
    """
    chunk_layout = (
        candidates.groupBy("area", "component")
        .agg(F.expr("sum(weight) AS weight"))
        .groupBy("area")
        .agg(
            F.expr("max_by(component, struct(weight, component)) AS heaviest"),
            F.expr(f"ceil(max(weight) / {_CHUNK_WEIGHT}) AS heavy"),
            F.expr(f"ceil((sum(weight) - max(weight)) / {_CHUNK_WEIGHT}) AS light"),
        )
    )
    hash_bucket = "pmod(xxhash64(node), {})".format
    chunk_expr = f"IF(component = heaviest, light + {hash_bucket('heavy')}, {hash_bucket('light')})"
    paired_chunks_expr = "sequence(0L, light + IF(component = heaviest, 0, heavy) - 1)"
    return (
        skew_join(candidates, chunk_layout, ["area"])
        .selectExpr(
            "*", f"{chunk_expr} AS chunk", f"explode({paired_chunks_expr}) AS other"
        )
        .selectExpr(
            "area",
            "least(chunk, other) AS low",
            "greatest(chunk, other) AS high",
            "chunk",
            "node",
            "component",
            "shingles",
        )
    )


def _find_links_in_tile(tile: pa.Table, threshold_pct: int) -> pa.Table:
    nodes = tile["node"].to_numpy()
    components = tile["component"].to_numpy().copy()
    chunks = tile["chunk"].to_numpy()
    is_low, is_high = (chunks == tile[side][0].as_py() for side in ("low", "high"))
    row_indices, shingles = unnest(tile["shingles"])
    vocabulary, shingle_ids = np.unique(shingles, return_inverse=True)
    offsets = np.flatnonzero(mark_run_starts(row_indices))
    sizes = np.bincount(row_indices)

    linked_nodes, partners = [], []
    for row in np.flatnonzero(is_low):
        min_sizes = np.minimum(sizes, sizes[row])
        max_sizes = np.maximum(sizes, sizes[row])
        is_candidate = (
            is_high
            & (components != components[row])
            & (100 * min_sizes >= threshold_pct * max_sizes)
        )
        if not is_candidate.any():
            continue
        shingle_mask = np.zeros(len(vocabulary), np.int32)
        shingle_mask[shingle_ids[offsets[row] : offsets[row] + sizes[row]]] = 1
        intersection_sizes = np.add.reduceat(shingle_mask[shingle_ids], offsets).astype(
            np.int64
        )
        is_similar = 100 * intersection_sizes >= threshold_pct * (
            sizes + sizes[row] - intersection_sizes
        )
        matched_components = np.unique(components[is_candidate & is_similar])
        components[np.isin(components, matched_components)] = components[row]
        linked_nodes += [nodes[row]] * len(matched_components)
        partners += matched_components.tolist()
    return build_links_table(linked_nodes, partners)
