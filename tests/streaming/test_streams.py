from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests import plain_ingest
from tests.helpers import assert_matches_sql, document, create_df, raw_match, rows
from tests.odd_tables import write_table
from touchline import tables as t
from touchline.store.layer import Layer
from touchline.streaming import change_log, queries
from touchline.streaming.feed import IngestMonitor
from touchline.streaming.job import LandingZone
from touchline.streaming.matches import LiveStandings, MatchUpsert


@pytest.fixture
def layer(spark, tmp_path):
    return Layer(spark, str(tmp_path / "layer"))


def ingest_and_process(job, *raw_rows):
    """Write the rows to the landing zone, process all available data and return the job's result."""
    spark = job.layer.spark
    landing_dir = Path(job.layer.folder.path).with_name("inbox")
    if raw_rows:
        raw_df = create_df(spark, t.RAW_MATCHES.schema, raw_rows).coalesce(1)
        raw_df.write.parquet(
            str(landing_dir / t.RAW_MATCHES.name / str(raw_rows[0]["id"]))
        )
    job.start(LandingZone(spark, str(landing_dir))).awaitTermination()
    return job.result()


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.stream_match_upsert, "continuously_merged_matches"),
        (queries.stream_live_standings, "league_tables"),
        (queries.stream_name_xref, "first_seen_spellings"),
        (queries.stream_ingest_monitor, "weekly_feed_health"),
        (queries.stream_club_values, "club_values"),
    ],
)
def test_streaming_result_matches_batch_sql(query, statement, data_dir, result):
    assert_matches_sql(result, data_dir, statement)


@pytest.mark.parametrize("query", [queries.stream_feed_to_bronze])
def test_each_document_is_written_to_bronze_exactly_once(query, data_dir, result):
    assert (
        plain_ingest.with_parsed_payloads(rows(result))
        == plain_ingest.parse_feed_rows(data_dir)[0]
    )


def test_standings_apply_corrections_and_retractions_but_ignore_stale_rows(layer):
    def ingest_and_get_points(row):
        return dict(
            rows(
                ingest_and_process(LiveStandings(layer), row).select(
                    "team", "total_points"
                )
            )
        )

    assert ingest_and_get_points(raw_match(1, document(1, "A", "B"))) == {
        "a": 3,
        "b": 0,
    }
    corrected = raw_match(2, document(1, "A", "C", goals=(1, 1)), day="2024-10-01")
    assert ingest_and_get_points(corrected) == {"a": 1, "c": 1}
    assert ingest_and_get_points(raw_match(3, document(1, "A", "B"))) == {
        "a": 1,
        "c": 1,
    }
    assert (
        ingest_and_get_points(
            raw_match(4, document(1, goals=(None, None)), day="2024-11-01")
        )
        == {}
    )


def test_running_job_publishes_rows_as_they_arrive(spark, layer, tmp_path):
    job = LiveStandings(layer)
    landing_dir = tmp_path / "inbox"
    (landing_dir / t.RAW_MATCHES.name).mkdir(parents=True)
    query = job.start(LandingZone(spark, str(landing_dir)), interval="100 milliseconds")
    try:
        for n in (1, 2):
            write_table(tmp_path, t.RAW_MATCHES, [raw_match(n, document(n))])
            (tmp_path / "raw_matches.parquet").rename(
                landing_dir / t.RAW_MATCHES.name / str(n)
            )
            # Wait twice: a trigger that listed files just before this one arrived ends the first wait early.
            for _ in range(2):
                query.processAllAvailable()
            assert rows(job.result().select("team", "wins")) == [("a", n), ("b", 0)]
    finally:
        query.stop()


def test_late_row_can_retract_the_version_that_set_the_teams(layer):
    def ingest_and_get_matches(*raw_rows):
        return rows(
            ingest_and_process(MatchUpsert(layer), *raw_rows).select(
                "away_team", "result"
            )
        )

    second_run_row = raw_match(2, document(1, "A", "C", goals=(0, 0)), day="2024-10-01")
    assert ingest_and_get_matches(
        raw_match(1, document(1, "A", "B")), second_run_row
    ) == [("b", "D")]
    assert ingest_and_get_matches(raw_match(3, document(1, goals=(None, None)))) == [
        ("c", "D")
    ]
    assert (
        ingest_and_get_matches(
            raw_match(4, document(1, goals=(-1, 0)), day="2024-10-01")
        )
        == []
    )


@pytest.mark.parametrize(
    "published", [False, True], ids=["before publishing", "after publishing"]
)
def test_batch_is_published_exactly_once_despite_crash(layer, published):
    class CrashingMonitor(IngestMonitor):
        def publish_batch(self, batch_df, batch_id):
            if published:
                super().publish_batch(batch_df, batch_id)
            raise InterruptedError

    with pytest.raises(StreamingQueryException):
        ingest_and_process(CrashingMonitor(layer), raw_match(1, document(1)))
    assert rows(ingest_and_process(IngestMonitor(layer)).select("documents")) == [(1,)]
    assert layer.version() == 1
    updated_metrics = ingest_and_process(IngestMonitor(layer), raw_match(2, "{}"))
    assert rows(updated_metrics.select("documents", "unreadable", "alert")) == [
        (2, 1, True)
    ]


def test_lost_checkpoint_raises_instead_of_skipping_batches(spark, layer):
    with layer.publish() as draft:
        draft.notes["ingest_monitor.last_batch"] = 5
    with pytest.raises(RuntimeError, match="checkpoint of ingest_monitor is older"):
        IngestMonitor(layer).publish_batch(spark.range(1), 0)


def test_change_log_compaction_preserves_rows(spark, layer, monkeypatch):
    monkeypatch.setattr(change_log, "_MERGED_AT_ONCE", 2)
    log = change_log.ChangeLog("counts", {"key": "int", "n": "int"}, key=["key"])
    parts = []
    for changes in (
        [(1, 1), (2, 1), (3, 1)],
        [(1, 2)],
        [(3, 2)],
        [(3, 3)],
        [(2, 0)],
        [(3, 5)],
    ):
        with layer.publish() as draft:
            log.merge(
                draft, create_df(spark, "key int, n int", changes), remove_if="n = 0"
            )
        parts.append(layer.snapshot().parts(log.table))

    assert rows(log.read(layer.snapshot())) == [(1, 2), (3, 5)]
    assert [*map(len, parts)] == [1, 1, 2, 1, 2, 2] and parts[3][0] == parts[5][0]


@pytest.mark.parametrize("job_type", [MatchUpsert, LiveStandings])
def test_single_row_batch_reads_only_affected_state(
    spark, layer, tmp_path, monkeypatch, job_type
):
    history = [
        raw_match(n, document(10_000 * n, f"H{n}", f"A{n}")) for n in range(1, 101)
    ]
    ingest_and_process(job_type(layer), *history)
    existing_parts = set(layer.snapshot().parts())
    scanned_parts = set()
    original_scan = layer.scan
    monkeypatch.setattr(
        layer,
        "scan",
        lambda table, parts: scanned_parts.update(parts) or original_scan(table, parts),
    )

    landing_dir = tmp_path / "inbox"
    write_table(
        landing_dir / t.RAW_MATCHES.name,
        t.RAW_MATCHES,
        [raw_match(101, document(10_000))],
    )
    query = job_type(layer).start(LandingZone(spark, str(landing_dir)))
    query.awaitTermination()

    assert scanned_parts and not scanned_parts & existing_parts
    for state in query.lastProgress.stateOperators:
        assert (
            state.numRowsTotal >= 100
            and 0 < state.customMetrics["rocksdbGetCount"] <= 12
        )
