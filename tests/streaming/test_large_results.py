"""Test that streaming output is read with a bounded row count per task, even from small files."""

import pytest
from pyspark.sql import functions as F

from tests.helpers import FakeTableReader, document, get_executed_plan, raw_match, rows
from touchline import tables as t
from touchline.store.layer import Layer
from touchline.streaming import change_log
from touchline.streaming.feed import IngestMonitor
from touchline.streaming.job import backfill
from touchline.streaming.matches import MatchUpsert
from touchline.streaming.names import NameRegistry

KEYS = range(600)
ROWS_PER_TASK = 50


@pytest.fixture
def backfilled(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(change_log, "_ROWS_PER_TASK", ROWS_PER_TASK)
    layer = Layer(spark, str(tmp_path / "layer"))
    return lambda job_type, raw_rows: backfill(
        job_type(layer), FakeTableReader(spark, {t.RAW_MATCHES: raw_rows})
    )


def assert_sorted_in_bounded_tasks(df):
    assert "Sort" not in get_executed_plan(df).split("Exchange")[-1]
    partition_sizes = dict(rows(df.groupBy(F.spark_partition_id()).count()))
    assert max(partition_sizes.values()) <= ROWS_PER_TASK


def test_matches_are_read_in_bounded_tasks(backfilled):
    original_rows = [raw_match(n, document(n)) for n in KEYS]
    corrected_rows = [
        raw_match(1000 + n, document(n, goals=(0, 0)), "2024-10-01") for n in KEYS
    ]
    matches = backfilled(MatchUpsert, original_rows + corrected_rows)
    assert rows(matches.select("match_id", "result")) == [(n, "D") for n in KEYS]
    assert_sorted_in_bounded_tasks(matches)


def test_team_names_are_read_in_bounded_tasks(backfilled):
    later_rows = [raw_match(n, document(n, f"T{n}", "T0"), "2024-10-01") for n in KEYS]
    earlier_rows = [raw_match(1000 + n, document(n, f"T{n}", "T0")) for n in KEYS]
    names = backfilled(NameRegistry, later_rows + earlier_rows)
    expected = sorted((f"T{n}", earlier_rows[n]["ingested_at"]) for n in KEYS)
    assert rows(names.select("source_name", "first_seen")) == expected
    assert_sorted_in_bounded_tasks(names)


def test_weekly_counts_are_read_in_bounded_tasks(backfilled):
    raw_rows = [
        raw_match(n, document(n)) | {"competition": f"C{n // 2}"}
        for n in range(2 * len(KEYS))
    ]
    weekly_counts = backfilled(IngestMonitor, raw_rows)
    assert rows(weekly_counts.select("competition", "documents")) == sorted(
        (f"C{n}", 2) for n in KEYS
    )
    assert_sorted_in_bounded_tasks(weekly_counts)
