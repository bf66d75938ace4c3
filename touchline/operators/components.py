"""Connected components, computed by alternating large-star and small-star passes.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of passes
is logarithmic in the longest path, the number of edges never grows, and each step is an
aggregation or a join, so no node's adjacency list is ever collected in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.operators.joins import skew_join
from touchline.scratch import RollingCheckpoint


def connected_components(
    input_edges: DataFrame, src_col: str, dst_col: str
) -> DataFrame:
    """Return each ``node`` in ``input_edges`` with its component's smallest node as ``component``."""
    endpoints = f"{src_col}, {dst_col}"
    checkpointer = RollingCheckpoint()
    edges = checkpointer.stage(
        input_edges.selectExpr(
            f"greatest({endpoints}) AS child", f"least({endpoints}) AS parent"
        )
        .filter("child != parent")
        .distinct()
    )
    while not _is_star_forest(edges):
        edges = checkpointer.stage(_small_star(checkpointer.stage(_large_star(edges))))
    return (
        input_edges.selectExpr(f"explode(array({endpoints})) AS child")
        .selectExpr("child", "child AS parent")
        .unionByName(edges)
        .groupBy(F.expr("child AS node"))
        .agg(F.expr("min(parent) AS component"))
    )


def _find_min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("child").agg(F.expr("min(parent) AS smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reattach each node's children to its smallest parent."""
    grandparents = _find_min_parents(edges).withColumnRenamed("child", "parent")
    return skew_join(edges, grandparents, ["parent"]).selectExpr(
        "child", "coalesce(smallest, parent) AS parent"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep only each node's smallest parent, and attach its other parents to that parent."""
    return (
        skew_join(edges, _find_min_parents(edges), ["child"])
        .selectExpr(
            "IF(parent = smallest, child, parent) AS child", "smallest AS parent"
        )
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every child has exactly one parent and no children."""
    return (
        edges.selectExpr("stack(2, child, true, parent, false) AS (node, is_child)")
        .groupBy("node")
        .agg(F.expr("bool_or(is_child) AND count(*) > 1 AS is_unsettled"))
        .filter("is_unsettled")
        .isEmpty()
    )
