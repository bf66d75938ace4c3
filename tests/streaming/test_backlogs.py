"""Test that the number of rows sorted per task does not grow with the backlog size."""

import pytest
from pyspark.sql import DataFrameWriter

from tests.helpers import FakeTableReader, document, raw_match, rows, utc
from tests.odd_tables import write_table
from touchline import tables as t
from touchline.store.layer import Layer
from touchline.streaming.feed import IngestMonitor
from touchline.streaming.job import LandingZone, backfill
from touchline.streaming.matches import LiveStandings, MatchUpsert
from touchline.streaming.names import NameRegistry

MATCH_VERSIONS = [
    raw_match(1, document(1, "A", "B")),
    raw_match(2, document(1, "A", "C", goals=(1, 1)), day="2024-10-01"),
]


@pytest.fixture
def layer(spark, tmp_path):
    return Layer(spark, str(tmp_path / "layer"))


@pytest.fixture
def backlog(spark, tmp_path, monkeypatch):
    """Return a landing zone in which each file fills one micro-batch."""
    monkeypatch.setattr("touchline.streaming.job._BATCH_BYTES_PER_TASK", 1)
    for row in MATCH_VERSIONS:
        folder = tmp_path / "inbox" / t.RAW_MATCHES.name / str(row["id"])
        folder.mkdir(parents=True)
        write_table(folder, t.RAW_MATCHES, [row])
    return LandingZone(spark, str(tmp_path / "inbox"))


def test_live_standings_processes_backlog_in_bounded_batches(layer, backlog):
    job = LiveStandings(layer)
    job.start(backlog).awaitTermination()
    assert layer.version() == 2
    assert rows(job.result().select("team", "total_points")) == [("a", 1), ("c", 1)]


def test_match_upsert_processes_backlog_in_bounded_batches(layer, backlog):
    job = MatchUpsert(layer)
    job.start(backlog).awaitTermination()
    assert layer.version() == 2
    assert rows(job.result().select("away_team", "result")) == [("b", "D")]


@pytest.fixture
def sorted_by(monkeypatch):
    """Record the columns passed to ``partitionBy``, which makes each write task sort all its rows."""
    partition_columns = []
    original_partition_by = DataFrameWriter.partitionBy
    monkeypatch.setattr(
        DataFrameWriter,
        "partitionBy",
        lambda writer, *columns: partition_columns.extend(columns)
        or original_partition_by(writer, *columns),
    )
    return partition_columns


def test_name_backfill_avoids_sort_when_sources_are_absent_from_some_batches(
    spark, layer, sorted_by
):
    stadium = {
        "id": 1,
        "run_id": "run",
        "ingested_at": utc("2024-08-01"),
        "raw_wiki_club": "D",
    }
    archive = FakeTableReader(
        spark, {t.RAW_MATCHES: MATCH_VERSIONS, t.RAW_STADIUMS: [stadium]}
    )
    names = backfill(NameRegistry(layer), archive).select("source_name", "first_seen")
    first_seen_dates = ("2024-09-02", "2024-09-02", "2024-10-01", "2024-08-01")
    assert rows(names) == list(zip("ABCD", map(utc, first_seen_dates)))
    assert not sorted_by


def test_monitor_backfill_avoids_sort_and_counts_each_row_once(spark, layer, sorted_by):
    archive = FakeTableReader(
        spark, {t.RAW_MATCHES: [raw_match(n, document(n)) for n in range(60)]}
    )
    assert rows(backfill(IngestMonitor(layer), archive).select("documents")) == [(60,)]
    assert layer.version() == 3 and not sorted_by
