"""DataFrame helpers that reduce shuffle size and clean up shuffle files in text-processing jobs."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.scratch import stage

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_MAX_BROADCAST_KEYS = 1_000_000


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily have Spark delete each step's shuffle files as soon as its output is written."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def filter_by_keys(
    rows: DataFrame, key: Column, keys_df: DataFrame, how: str
) -> DataFrame:
    """Semi- or anti-join wide rows against a single-column DataFrame of integer keys.

    Eagerly counts the distinct keys and broadcasts them if there are at most a million, which
    avoids shuffling ``rows``.
    """
    keys_df = stage(keys_df.toDF("listed_key").distinct())
    right_df = (
        F.broadcast(keys_df) if keys_df.count() <= _MAX_BROADCAST_KEYS else keys_df
    )
    return rows.join(right_df, key == keys_df["listed_key"], how)
