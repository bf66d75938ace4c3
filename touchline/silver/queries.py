"""Queries that load single silver tables into a working copy of the raw tables in ``data_dir``.

The merge queries run two loads, first the rows ingested before ``cut_off`` and then all rows, to
show how an incremental load changes the existing table.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from touchline import tables as t
from touchline.config import DEFAULT_CUT_OFF
from touchline.operators.merge import label_changes
from touchline.plans.silver_load import load_silver
from touchline.silver import stadiums
from touchline.silver.derived import open_bronze, open_silver
from touchline.silver.market_values import SQUAD_METRIC_COLUMNS, VALUE_RULES
from touchline.silver.matches import FIXTURE_COLUMNS, MATCH_RULES, SCORE_COLUMNS
from touchline.silver.records import RecordRules
from touchline.silver.stadiums import STADIUM_ATTRIBUTE_COLUMNS, STADIUM_RULES
from touchline.sources.parquet import ParquetFolderReader
from touchline.store.table import Table
from touchline.warehouse import NAME_FUNCTION, Warehouse, register_name_function


def _load_table(
    spark: SparkSession, data_dir: str, table: Table, rules: RecordRules
) -> DataFrame:
    warehouse = Warehouse.working_copy(spark, data_dir, [rules.source])
    return load_silver(warehouse, [table, t.QUARANTINE]).read(table)


def _load_table_incrementally(
    warehouse: Warehouse, table: Table, cut_off: datetime
) -> list[DataFrame]:
    return [
        load_silver(warehouse, [table], until).read(table) for until in (cut_off, None)
    ]


def canonical_team_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every club with its canonical name, computed by the registered SQL function."""
    register_name_function(spark)
    clubs = ParquetFolderReader(spark, data_dir).read(t.CLUBS)
    return clubs.selectExpr(
        "club_id", "club_name", f"{NAME_FUNCTION}(club_name) AS canonical_name"
    )


def match_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every raw match document parsed into typed columns."""
    documents = open_silver(spark, data_dir).read(t.MATCH_DOCUMENTS)
    return documents.selectExpr(
        "id",
        "competition",
        "season_id",
        "match_id",
        "match_date",
        "home_name",
        "home_tla",
        "away_name",
        "away_tla",
        "home_goals",
        "away_goals",
    )


def stadium_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every scraped stadium row with its capacity and years parsed from free text."""
    records = stadiums.stadium_records(
        open_bronze(spark, data_dir).read(t.RAW_STADIUMS)
    )
    return records.selectExpr(
        "id",
        *STADIUM_RULES.key,
        "capacity",
        "capacity_overflows",
        "opened_date",
        "closed_date",
    )


def silver_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seasons found in the match feed or the valuations."""
    warehouse = Warehouse.working_copy(
        spark, data_dir, [t.RAW_MATCHES, t.RAW_CLUB_VALUES]
    )
    return load_silver(warehouse, [t.SEASONS]).read(t.SEASONS)


def silver_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one team per canonical name, with the display name from its top-priority source."""
    return load_silver(Warehouse.working_copy(spark, data_dir), [t.TEAMS]).read(t.TEAMS)


def silver_name_xref(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cross-reference from each source's team names to the canonical names."""
    published = load_silver(Warehouse.working_copy(spark, data_dir), [t.TEAM_NAME_XREF])
    return published.read(t.TEAM_NAME_XREF).drop("xref_id", "created_at")


def silver_market_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest squad valuation for each team and season."""
    values = _load_table(spark, data_dir, t.TEAM_MARKET_VALUES, VALUE_RULES)
    return values.drop("valuation_id", "team_id")


def silver_stadium_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's stadium history, with superseded tenancies end-dated."""
    history = _load_table(spark, data_dir, t.STADIUM_HISTORY, STADIUM_RULES)
    return history.drop("stadium_history_id", "team_id")


def silver_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one validated row per played match."""
    return _load_table(spark, data_dir, t.MATCHES, MATCH_RULES).drop(
        "home_team_id", "away_team_id"
    )


def silver_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarantined bronze rows with their rejection reasons."""
    published = load_silver(Warehouse.working_copy(spark, data_dir), [t.QUARANTINE])
    return published.read(t.QUARANTINE).select("source_table", "id", "reason")


def silver_teams_extend(
    spark: SparkSession, data_dir: str, cut_off: datetime = DEFAULT_CUT_OFF
) -> DataFrame:
    """Return teams after two loads, with ``added_in`` identifying the load that inserted each."""
    before, after = _load_table_incrementally(
        Warehouse.working_copy(spark, data_dir), t.TEAMS, cut_off
    )
    return label_changes(before, after, ["canonical_name"], ["team_id"]).selectExpr(
        *after.columns, "IF(outcome = 'inserted', 2, 1) AS added_in"
    )


def silver_market_values_upsert(
    spark: SparkSession, data_dir: str, cut_off: datetime = DEFAULT_CUT_OFF
) -> DataFrame:
    """Return market values after two loads, with the second load's ``outcome`` for each row."""
    warehouse = Warehouse.working_copy(spark, data_dir, [t.RAW_CLUB_VALUES])
    before, after = _load_table_incrementally(warehouse, t.TEAM_MARKET_VALUES, cut_off)
    after = after.select(*VALUE_RULES.key, *SQUAD_METRIC_COLUMNS)
    return label_changes(before, after, VALUE_RULES.key, SQUAD_METRIC_COLUMNS)


def silver_stadiums_upsert(
    spark: SparkSession, data_dir: str, cut_off: datetime = DEFAULT_CUT_OFF
) -> DataFrame:
    """Return stadium history after two loads, with the second load's ``outcome`` for each row."""
    warehouse = Warehouse.working_copy(spark, data_dir, [t.RAW_STADIUMS])
    before, after = _load_table_incrementally(warehouse, t.STADIUM_HISTORY, cut_off)
    after = after.select(*STADIUM_RULES.key, *STADIUM_ATTRIBUTE_COLUMNS)
    return label_changes(before, after, STADIUM_RULES.key, STADIUM_ATTRIBUTE_COLUMNS)


def silver_matches_upsert(
    spark: SparkSession, data_dir: str, cut_off: datetime = DEFAULT_CUT_OFF
) -> DataFrame:
    """Return matches after two loads, with the second load's ``outcome`` for each row."""
    warehouse = Warehouse.working_copy(spark, data_dir, [t.RAW_MATCHES])
    before, after = _load_table_incrementally(warehouse, t.MATCHES, cut_off)
    after = after.select(*MATCH_RULES.key, *FIXTURE_COLUMNS, *SCORE_COLUMNS)
    return label_changes(before, after, MATCH_RULES.key, SCORE_COLUMNS)
