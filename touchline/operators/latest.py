"""Top-N selection and deduplication by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows per key, with their row number in ``rank_col``.

    ``order_by`` holds SQL sort expressions. Spark applies the limit in every map task before the
    shuffle (a partial WindowGroupLimit), so even a hot key shuffles at most ``limit`` rows per task.
    """
    window = f"PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order_by)}"
    ranked_df = df.selectExpr("*", f"row_number() OVER ({window}) AS {rank_col}")
    return ranked_df.filter(f"{rank_col} <= {limit}")


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key. As in ``top_per_key``, duplicates are pruned map-side."""
    return top_per_key(df, keys, order_by, 1, "_place").drop("_place")


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key, sorting the ``order_by`` columns descending with nulls last."""
    return first_per_key(df, keys, [f"{name} DESC NULLS LAST" for name in order_by])
