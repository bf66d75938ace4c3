"""Find missing pairs in round-robin groups, where every member should be paired with every other."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.operators.frames import repartition_for_fanout
from touchline.operators.joins import join_roles, skew_join
from touchline.operators.keys import assign_keys

_PAIRS_PER_BLOCK = 1024


def find_missing_pairs(
    pairs: DataFrame, keys: Sequence[str], first_col: str, second_col: str
) -> DataFrame:
    """Return the ordered pairs of distinct group members that are missing from ``pairs``.

    A group's members are all values that occur in its pairs. They are numbered consecutively, so a
    member's missing pairs are the gaps between its partners' numbers. Only those gaps are expanded,
    in blocks distributed across all tasks, so the cost scales with input plus output size.
    """
    roles = ["first", "second"]
    members = pairs.selectExpr(
        *keys, f"explode(array({first_col}, {second_col})) AS member"
    ).distinct()
    members = assign_keys(members, "number", [*keys, "member"])
    bounds = members.groupBy(*keys).agg(
        F.expr("min(number) AS low"), F.expr("max(number) AS high")
    )

    renamed = pairs.selectExpr(
        *keys, f"{first_col} AS first_member", f"{second_col} AS second_member"
    )
    existing = join_roles(renamed, members, "member", roles, keys)
    # Sentinels just outside the group's range bound the end gaps; one more excludes the self-pair.
    sentinels = skew_join(members, bounds, keys).selectExpr(
        "number AS first_number",
        "explode(array(low - 1, number, high + 1)) AS second_number",
    )
    previous = (
        "lag(second_number) OVER (PARTITION BY first_number ORDER BY second_number)"
    )
    gaps = (
        sentinels.unionByName(existing.select(*sentinels.columns))
        .selectExpr("*", f"{previous} AS previous")
        .filter("second_number - previous > 1")
        .selectExpr("first_number", "previous + 1 AS low", "second_number - 1 AS high")
    )
    blocks = gaps.withColumn(
        "low", F.expr(f"explode(sequence(low, high, {_PAIRS_PER_BLOCK}))")
    )
    missing = repartition_for_fanout(blocks, "first_number", "low").selectExpr(
        "first_number",
        f"explode(sequence(low, least(high, low + {_PAIRS_PER_BLOCK - 1}))) AS second_number",
    )
    return join_roles(missing, members, "number", roles).selectExpr(
        *(f"first_{key} AS {key}" for key in keys),
        f"first_member AS {first_col}",
        f"second_member AS {second_col}",
    )
