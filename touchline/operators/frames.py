"""Helpers for creating, combining and repartitioning DataFrames."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching columns by name."""
    return reduce(DataFrame.unionByName, dfs)


def create_literal_df(
    spark: SparkSession, rows: Sequence[Mapping], schema: str
) -> DataFrame:
    """Create a DataFrame from a few records without starting Python workers."""
    records = F.from_json(F.lit(json.dumps(rows)), f"array<struct<{schema}>>")
    return spark.range(0, 1, 1, 1).select(F.inline(records)).limit(len(rows))


def repartition_for_fanout(df: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition rows into a fixed number of partitions before a fan-out.

    Adaptive query execution sizes tasks by their input and would coalesce these rows into one task.
    """
    return df.repartition(get_shuffle_partitions(df.sparkSession), *keys)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_for_parsing(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a scan across all cores before parsing.

    Spark sizes splits by compressed bytes, and markup compresses so well that a few splits can
    hold a lot of parsing work. A scan with enough splits is returned unchanged, without a shuffle.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming or not 0 < df.rdd.getNumPartitions() <= num_cores * 2 // 3:
        return df
    return df.repartition(num_cores, *keys)
