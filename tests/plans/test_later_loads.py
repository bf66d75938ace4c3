"""Tests for incremental loads into an already populated warehouse."""

from functools import partial

import pytest

from tests.helpers import (
    FakeTableReader,
    document,
    create_df,
    raw_match,
    rows,
    fetch_crosscheck_records,
)
from touchline import tables as t
from touchline.concurrency import run_concurrently
from touchline.gold.changes import gold_changes
from touchline.operators import key_set
from touchline.plans.gold_load import load_gold, record_changes
from touchline.plans.queries import warehouse_sql_catalog
from touchline.plans.silver_load import load_silver
from touchline.quality.queries import upsert_drift
from touchline.sources.parquet import ParquetFolderReader
from touchline.warehouse import Warehouse


def load_raw_matches(warehouse, *raw_rows):
    with warehouse.bronze.publish() as bronze:
        bronze.append(
            t.RAW_MATCHES, create_df(warehouse.spark, t.RAW_MATCHES.schema, raw_rows)
        )
    return load_silver(warehouse, [t.MATCHES])


def test_incremental_merge_matches_full_reload(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(key_set, "_MAX_BROADCAST_KEYS", 30)
    reader = ParquetFolderReader(spark, odd_dir)

    def load_out_of_order_batches(from_scratch):
        warehouse = Warehouse.scratch(spark)
        for batch_filter in ("id % 8 < 5", "id % 8 IN (5, 6)", "id % 8 = 7"):
            with warehouse.bronze.publish() as bronze:
                for table in t.BRONZE_TABLES:
                    bronze.append(table, reader.read(table).filter(batch_filter))
            silver = load_silver(warehouse, from_scratch=from_scratch)
        tables = (*t.SILVER_TABLES, t.QUARANTINE)
        return {table: rows(silver.read(table).drop("created_at")) for table in tables}

    incremental, full_reload = run_concurrently(
        spark, *(partial(load_out_of_order_batches, f) for f in (False, True))
    )
    assert all(full_reload.values()) and incremental == full_reload


def test_batch_rewrites_only_changed_season_partitions(spark):
    warehouse = Warehouse.scratch(spark)
    ingested_at = "2025-09-01"
    first = load_raw_matches(
        warehouse,
        raw_match(1, document(1), ingested_at, "2023"),
        raw_match(2, document(2), ingested_at),
    )
    old_season_part, new_season_part = first.parts(t.MATCHES)

    season_change = raw_match(3, document(2, goals=(0, 5)), "2025-10-01", season="2023")
    late_arrival = raw_match(4, document(1, goals=(7, 7)), "2025-08-01", season="2023")
    second = load_raw_matches(warehouse, season_change, late_arrival)
    assert old_season_part in second.parts(t.MATCHES)
    assert second.parts(t.TEAMS) == first.parts(t.TEAMS)
    assert f"{warehouse.root}/silver/{new_season_part}" in warehouse.unused_parts()
    matches_df = second.read(t.MATCHES).select("match_id", "season_id", "result")
    assert rows(matches_df) == [(1, "2023", "H"), (2, "2024", "A")]

    annulled_match = raw_match(5, document(1, goals=(None, None)), "2025-10-01")
    assert load_raw_matches(warehouse, annulled_match).parts(t.MATCHES) == second.parts(
        t.MATCHES
    )
    drift_df = upsert_drift(spark, warehouse.root).select(
        "match_id", "withdrawn", "stale_columns"
    )
    assert rows(drift_df) == [(1, True, ()), (2, False, ("season_id",))]


def test_catalog_views_reflect_external_commits_but_not_failed_loads(spark):
    warehouse = Warehouse.scratch(spark, sql_prefix="kept_")
    other_session = spark.newSession()
    warehouse.set_up()
    spark.sql("CREATE VIEW kept_silver.unrelated AS SELECT 1 AS one")
    load_raw_matches(Warehouse(spark, warehouse.root), raw_match(1, document(1)))
    with pytest.raises(ZeroDivisionError), warehouse.silver.publish() as transaction:
        transaction.replace(t.MATCHES, t.MATCHES.empty(spark))
        raise ZeroDivisionError
    assert rows(
        other_session.sql("SELECT match_id, season_id FROM kept_silver.matches")
    ) == [(1, "2024")]

    warehouse.tear_down()
    assert [view.name for view in other_session.catalog.listTables("kept_silver")] == [
        "unrelated"
    ]
    assert not other_session.catalog.functionExists("kept_silver.canonical_team_name")


@pytest.mark.parametrize("query", [warehouse_sql_catalog])
@pytest.mark.parametrize("data_dir", ["small_dir"], indirect=True)
def test_sql_catalog_reflects_each_lifecycle_phase(query, data_dir, result):
    actual = {
        (phase, name): (exists, count) for phase, _, name, exists, count in rows(result)
    }
    assert len(actual) == 4 * 18
    assert {state for (phase, _), state in actual.items() if phase == "set_up"} == {
        (True, 0)
    }
    assert {state for (phase, _), state in actual.items() if phase == "torn_down"} == {
        (False, None)
    }
    for row in fetch_crosscheck_records(data_dir, "restart_row_counts"):
        phase = "first_load" if row["phase"] == "stopped" else "second_load"
        assert actual[phase, row["table_name"]] == (True, row["row_count"])
    assert actual["second_load", "dim_away_team"] == actual["second_load", "dim_team"]
    assert actual["first_load", "raw_matches"] < actual["second_load", "raw_matches"]
    teams = {
        row["team"] for row in fetch_crosscheck_records(data_dir, "stadium_records")
    }
    assert actual["second_load", "name_rule"] == (True, len(teams))


def test_gold_changes_ignores_renumbered_surrogate_keys(spark):
    before = {
        t.DIM_TEAM: [(1, 1, "A", "a")],
        t.DIM_STADIUM: [(1, "A", "Old"), (2, "A", "Park", None, 1)],
    }
    after = {
        t.DIM_TEAM: [(2, 7, "A", "a"), (1, 8, "B", "b")],
        t.DIM_STADIUM: [(1, "A", "Park", 9)],
    }
    changes_df = gold_changes(
        FakeTableReader(spark, before), FakeTableReader(spark, after)
    )
    assert rows(changes_df.drop("old_values")) == [
        ("dim_stadium", "A", "Old", "", "deleted", (), None),
        (
            "dim_stadium",
            "A",
            "Park",
            "",
            "updated",
            ("capacity", "opened_date"),
            '{"capacity":9}',
        ),
        ("dim_team", "b", "", "", "inserted", (), '{"display_name":"B"}'),
    ]


def test_record_changes_is_idempotent_per_commit(spark):
    warehouse = Warehouse.scratch(spark)
    load_raw_matches(warehouse, raw_match(1, document(1)))
    for run_id, teams in (("first", ["a", "b"]), ("again", [])):
        load_gold(warehouse, [t.DIM_TEAM], run_id=run_id)
        for _ in range(2):
            changes_df = record_changes(warehouse).select("run_id", "key_1")
            assert rows(changes_df) == [(run_id, team) for team in teams]
