from itertools import groupby
from random import Random

import pytest
from hypothesis import HealthCheck, example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.helpers import create_df, rows
from touchline.operators import ordered
from touchline.operators.keys import assign_keys, fill_missing_keys, sorted_slices
from touchline.operators.ordered import (
    apply_by_group_size,
    collapse_runs,
    number_runs,
    with_trailing_aggregates,
)

pytestmark = pytest.mark.usefixtures("as_if_large")

KEY_STRATEGY = st.sampled_from("abbbbc")
STATE_STRATEGY = st.sampled_from([None, 1, 1, 1, 2])


def test_assign_keys_is_gapless_across_partitions(spark):
    values = Random(1).sample(range(10_000), 500)
    input_df = create_df(spark, "value int", [(v,) for v in [*values, None]])
    keyed_df = assign_keys(input_df, "key", [F.asc_nulls_last("value")])
    assert keyed_df.rdd.getNumPartitions() == 8
    assert rows(keyed_df) == list(enumerate([*sorted(values), None], start=1))


def test_assign_keys_handles_empty_input(spark):
    assert rows(assign_keys(spark.range(0), "key", ["id"])) == []


def test_fill_missing_keys_keeps_existing_keys_and_continues_from_max(spark):
    merged_df = create_df(
        spark, "name string, id bigint", [("a", None), ("b", 40), ("c", None), ("d", 2)]
    )
    filled_df = fill_missing_keys(merged_df, merged_df.dropna(), "id", ["name"])
    assert rows(filled_df) == [("a", 41), ("b", 40), ("c", 42), ("d", 2)]


@settings(
    max_examples=6,
    deadline=None,
    derandomize=True,
    suppress_health_check=[HealthCheck.function_scoped_fixture],
)
@given(st.lists(st.tuples(KEY_STRATEGY, STATE_STRATEGY), min_size=60))
@example([("a", 1)] * 100)
@example([("a", n) for n in range(100)])
@example([])
def test_number_runs_handles_groups_spanning_partitions(spark, events):
    records = [(key, time, state) for time, (key, state) in enumerate(events)]
    expected = [
        (*record, run_number)
        for _, group in groupby(sorted(records), lambda record: record[0])
        for run_number, (_, run) in enumerate(
            groupby(group, lambda record: record[2]), start=1
        )
        for record in run
    ]
    input_df = create_df(spark, "key string, time int, state int", records)
    assert (
        rows(number_runs(input_df, ["key"], ["time"], {"run": ["state"]})) == expected
    )


def test_dense_rank_partitions_stay_balanced_when_most_rows_tie(spark, monkeypatch):
    slices = []

    def record_slices(*args):
        slices.append(sorted_slices(*args))
        return slices[-1]

    monkeypatch.setattr(ordered, "sorted_slices", record_slices)
    teams_df = spark.range(4000).selectExpr(
        "id", "'all' AS league", "greatest(id - 3997, 0) AS score"
    )
    ranked_df = number_runs(
        teams_df, ["league"], [F.desc("score")], {"rank": ["score"]}
    )

    assert rows(ranked_df.groupBy("score", "rank").count()) == [
        (0, 3, 3998),
        (1, 2, 1),
        (2, 1, 1),
    ]
    assert max(size for _, size in rows(slices[0].groupBy("_slice").count())) < 1000


def test_trailing_aggregates_span_blocks_but_not_groups(spark):
    group_starts = (0, 5, 42)
    input_df = spark.range(90).selectExpr("id", "int(id >= 5) + int(id >= 42) AS key")
    result_df = with_trailing_aggregates(
        input_df, ["key"], ["id"], 6, {"before": "collect_list(id)"}
    )
    assert rows(result_df.select("id", "before")) == [
        (n, tuple(range(max(n - 6, *(s for s in group_starts if s <= n)), n)))
        for n in range(90)
    ]


def test_trailing_aggregates_exclude_same_timestamp_rows_in_small_and_large_groups(
    spark,
):
    input_df = spark.range(39).selectExpr(
        "id", "id DIV 3 AS time", "id >= 9 AS is_large"
    )
    result_df = with_trailing_aggregates(
        input_df, ["is_large"], ["time", "id"], 2, {"before": "sum(id)"}
    )
    assert rows(result_df.select("id", "before")) == [
        (n, None if first_id in (0, 9) else (first_id - 1) + (first_id - 2))
        for first_id in range(0, 39, 3)
        for n in range(first_id, first_id + 3)
    ]


def test_collapsed_runs_end_where_the_next_begins_in_small_and_large_groups(spark):
    states = {"large": [None] * 8 + [1] * 20 + [None], "small": [1, 1, None, 1]}
    records = [
        (key, *event) for key, values in states.items() for event in enumerate(values)
    ]
    input_df = create_df(spark, "key string, time int, state int", records)
    aggregates = {"since": "min(time)", "length": "count(*)"}
    runs_df = collapse_runs(
        input_df, ["key"], ["time"], ["state"], aggregates, {"until": "since"}
    )
    assert rows(runs_df) == [
        ("large", 1, None, 0, 8, 8),
        ("large", 2, 1, 8, 20, 28),
        ("large", 3, None, 28, 1, None),
        ("small", 1, 1, 0, 2, 2),
        ("small", 2, None, 2, 1, 3),
        ("small", 3, 1, 3, 1, None),
    ]


@pytest.mark.parametrize(
    ("max_keys", "small_group_goes"), [(2, "whole"), (1, "in pieces")]
)
def test_splits_only_oversized_groups_unless_broadcast_limit_is_exceeded(
    spark, monkeypatch, max_keys, small_group_goes
):
    monkeypatch.setattr(ordered, "_MAX_BROADCAST_KEYS", max_keys)
    result_df = apply_by_group_size(
        create_df(spark, "key string", "aabbbccc"),
        ["key"],
        limit=2,
        whole=lambda df: df.selectExpr("key", "'whole' AS way"),
        in_pieces=lambda df: df.selectExpr("key", "'in pieces' AS way"),
    )
    assert dict(rows(result_df)) == {
        "a": small_group_goes,
        "b": "in pieces",
        "c": "in pieces",
    }
