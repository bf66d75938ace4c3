"""Gapless surrogate keys without the single-partition bottleneck of a global ``row_number``."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.scratch import checkpoint

# monotonically_increasing_id() stores the row index within a partition in its lower 33 bits.
_ROW_INDEX_IN_PARTITION = f"monotonically_increasing_id() & {2**33 - 1}"


def sorted_slices(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Range-partition and sort, adding the partition ID ``_slice`` and a 0-based ``_row`` within it.

    Range boundaries come from sampling. The checkpoint fixes them, so that every downstream
    reader and every retried task sees the same partitions.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return checkpoint(
        sorted_df.selectExpr(
            "*", "spark_partition_id() AS _slice", f"{_ROW_INDEX_IN_PARTITION} AS _row"
        )
    )


def assign_keys(
    df: DataFrame, key_col: str, order_by: Sequence[Column | str]
) -> DataFrame:
    """Prepend ``key_col`` with consecutive keys starting at 1, ordered by ``order_by``.

    Each partition is offset by the row counts of those before it; only the counts are collected.
    """
    sorted_df = sorted_slices(df, order_by)
    has_multiple_partitions = sorted_df.rdd.getNumPartitions() > 1
    row_counts = (
        dict(sorted_df.groupBy("_slice").count().collect())
        if has_multiple_partitions
        else {}
    )
    offsets = accumulate(
        (row_counts.get(i, 0) for i in range(max(row_counts, default=0))), initial=1
    )
    offset_expr = f"array({', '.join(f'{offset}L' for offset in offsets)})[_slice]"
    return sorted_df.selectExpr(
        f"{offset_expr} + _row AS {key_col}", "* EXCEPT (_slice, _row)"
    )


def fill_missing_keys(
    merged_df: DataFrame, existing_df: DataFrame, key_col: str, order_by: Sequence[str]
) -> DataFrame:
    """Fill nulls in ``key_col`` with consecutive keys after the maximum in ``existing_df``."""
    max_key = existing_df.selectExpr(f"coalesce(max({key_col}), 0)").scalar()
    # Nulls sort first, so the new rows are numbered from 1.
    numbered_df = assign_keys(merged_df, "_number", [key_col, *order_by]).withColumn(
        "_greatest", max_key
    )
    filled_key = F.expr(f"coalesce({key_col}, _greatest + _number)")
    return numbered_df.withColumn(key_col, filled_key).drop("_number", "_greatest")
