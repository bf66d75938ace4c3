"""Output that grows quadratically with group size must be distributed across partitions."""

from pyspark.sql import functions as F

from touchline.operators.intervals import Period, find_overlapping_periods
from touchline.operators.pairs import find_missing_pairs


def assert_balanced_partitions(df, expected_count):
    partition_sizes = [
        count for _, count in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert (
        sum(partition_sizes) == expected_count
        and max(partition_sizes) <= expected_count / 4
    )


def test_missing_pairs_of_one_large_group_are_evenly_partitioned(spark):
    pairs_df = spark.range(1000).selectExpr(
        "1 AS league", "2 * id AS home", "2 * id + 1 AS away"
    )
    assert_balanced_partitions(
        find_missing_pairs(pairs_df, ["league"], "home", "away"), 2000 * 1999 - 1000
    )


def test_overlapping_periods_of_one_key_are_evenly_partitioned(spark):
    periods_df = spark.range(2000).selectExpr(
        "1 AS team", "id", "1900 AS since", "int(NULL) AS until"
    )
    assert_balanced_partitions(
        find_overlapping_periods(periods_df, Period("team", "id", "since", "until")),
        1_999_000,
    )
