"""Equi-joins that handle key skew on the left side."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def disable_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join for a fact-sized input that Spark might underestimate and broadcast."""
    return df.hint("merge")


def skew_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join on ``keys`` so that adaptive query execution (AQE) can split skewed partitions.

    AQE broadcasts a side it has measured as small, and otherwise splits oversized shuffle
    partitions. It skips the split when the join shares its partitioning with an adjacent
    aggregation, join or window. Adding a hash of the keys to the join condition leaves the result
    unchanged but gives the join its own shuffles, which can always be split.
    """
    # One bit is enough and, unlike a full hash, adds almost nothing to a compressed shuffle.
    hash_bit = F.xxhash64(*keys) < 0
    return (
        left.withColumn("_key_hash", hash_bit)
        .join(right.withColumn("_key_hash", hash_bit), ["_key_hash", *keys], how)
        .drop("_key_hash")
    )


def join_roles(
    facts: DataFrame,
    dimension: DataFrame,
    key: str,
    roles: Sequence[str],
    shared_keys: Sequence[str] = (),
) -> DataFrame:
    """Left-join a role-playing dimension once per role, prefixing its columns with the role.

    With key 'team' and role 'home', the join key is ``facts.home_team`` and the dimension's
    'rating' becomes 'home_rating'. ``shared_keys`` are additional join keys and are not prefixed.
    """
    role_cols = [name for name in dimension.columns if name not in shared_keys]
    for role in roles:
        role_dimension = dimension.selectExpr(
            *shared_keys, *(f"{c} AS {role}_{c}" for c in role_cols)
        )
        facts = skew_join(facts, role_dimension, [*shared_keys, f"{role}_{key}"])
    return facts
