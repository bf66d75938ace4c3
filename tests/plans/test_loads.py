import pytest

from tests.helpers import (
    assert_matches_sql,
    document,
    get_executed_plan,
    create_df,
    raw_match,
    rows,
)
from touchline import tables as t
from touchline.analytics.queries import stadium_home_record
from touchline.plans import queries
from touchline.plans.gold_load import load_gold
from touchline.plans.silver_load import load_silver
from touchline.silver.derived import open_silver
from touchline.warehouse import Warehouse


@pytest.fixture(scope="module")
def loaded(spark, odd_dir):
    warehouse = Warehouse.working_copy(spark, odd_dir)
    load_silver(warehouse)
    load_gold(warehouse)
    return warehouse


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.load_silver, "silver_row_counts"),
        (queries.load_gold, "gold_row_counts"),
        (queries.warehouse_gated_run, "gated_run_stages"),
        (queries.warehouse_restart, "restart_row_counts"),
        (queries.warehouse_reset, "reset_row_counts"),
    ],
)
@pytest.mark.parametrize("data_dir", ["small_dir"], indirect=True)
def test_query_matches_sql(query, statement, data_dir, result):
    assert_matches_sql(result, data_dir, statement)


@pytest.mark.parametrize("table", t.GOLD_TABLES, ids=lambda table: table.name)
def test_gold_from_published_silver_matches_sql(loaded, odd_dir, table):
    assert_matches_sql(loaded.gold.read(table), odd_dir, table.name)


def test_reports_run_on_a_published_warehouse(spark, loaded, odd_dir):
    assert_matches_sql(
        stadium_home_record(spark, loaded.root), odd_dir, "stadium_home_record"
    )


def test_metastore_exposes_empty_then_loaded_warehouse(spark, loaded):
    Warehouse.scratch(spark).export_names()
    assert rows(spark.table("gold.dim_home_team")) == []

    loaded.export_names()
    other_session = spark.newSession()
    assert rows(other_session.table("silver.matches")) == rows(
        loaded.silver.read(t.MATCHES)
    )
    assert rows(other_session.table("raw.raw_stadiums")) == rows(
        loaded.bronze.read(t.RAW_STADIUMS)
    )
    names_match_df = other_session.sql(
        """SELECT bool_and(silver.canonical_team_name(display_name) = away_team)
           FROM gold.fct_match JOIN gold.dim_away_team USING (away_team_key)"""
    )
    assert rows(names_match_df) == [(True,)]

    loaded.drop_names()
    assert not spark.catalog.tableExists("gold.fct_match")
    assert not loaded.gold.read(t.FCT_MATCH).isEmpty()


def test_season_filter_prunes_partitions(loaded):
    season_df = loaded.silver.read(t.MATCHES).filter("season_id = '2024'")
    assert season_df.dtypes == list(t.MATCHES.types.items())
    assert "PartitionFilters: [isnotnull(season_id" in get_executed_plan(season_df)


def test_reload_is_idempotent(loaded):
    silver = loaded.silver.snapshot()
    gold = loaded.gold.snapshot()
    assert load_silver(loaded).parts() == silver.parts()
    reloaded_silver = load_silver(loaded, from_scratch=True)
    reloaded_gold = load_gold(loaded)
    for table in (*t.SILVER_TABLES, t.QUARANTINE):
        assert rows(reloaded_silver.read(table)) == rows(silver.read(table)), table.name
    for table in t.GOLD_TABLES:
        assert rows(reloaded_gold.read(table)) == rows(gold.read(table)), table.name


def test_incremental_load_parses_only_new_payloads(spark):
    warehouse = Warehouse.scratch(spark)
    for match_id in (1, 2):
        with warehouse.bronze.publish() as bronze:
            batch = [raw_match(match_id, document(match_id))]
            bronze.append(t.RAW_MATCHES, create_df(spark, t.RAW_MATCHES.schema, batch))
        silver = load_silver(warehouse, [t.MATCHES])

    new_documents_df = silver.read_parts(
        t.MATCH_DOCUMENTS, silver.parts(t.MATCH_DOCUMENTS)[1:]
    )
    assert rows(new_documents_df.select("id")) == [(2,)]
    assert rows(silver.read(t.MATCHES).select("match_id")) == [(1,), (2,)]


def test_set_up_and_tear_down_manage_catalog_objects(spark, odd_dir):
    warehouse = Warehouse.scratch(spark, sql_prefix="trial_")

    def list_views():
        return {view.name for view in spark.catalog.listTables(pattern="trial_*")}

    warehouse.set_up()
    assert len(list_views()) == 15 + 2
    assert spark.table("trial_dim_away_team").columns[0] == "away_team_key"
    assert dict(spark.table("trial_matches").dtypes) == t.MATCHES.types
    assert rows(spark.sql("SELECT trial_canonical_team_name('A F.C.')")) == [("a",)]
    warehouse.attach_bronze(odd_dir)
    assert not spark.table("trial_raw_matches").isEmpty()
    assert not open_silver(spark, warehouse.root).read(t.SEASONS).isEmpty()

    warehouse.tear_down()
    warehouse.tear_down()
    assert list_views() == set()
    assert not spark.catalog.functionExists("trial_canonical_team_name")
