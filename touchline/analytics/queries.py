"""Analytics queries over ``data_dir``: a warehouse, or a directory of raw and source tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from touchline import tables as t
from touchline.analytics import form, grounds, results, squads, standings
from touchline.config import DEFAULT_CUT_OFF, DEFAULT_SEASONS, Scope
from touchline.gold.facts import with_squad_metrics
from touchline.gold.standings import league_tables
from touchline.silver.derived import open_bronze, open_silver, derive_silver_snapshots
from touchline.silver.teams import resolve_display_names
from touchline.sources.parquet import ParquetFolderReader


def _matches(spark: SparkSession, data_dir: str) -> DataFrame:
    return open_silver(spark, data_dir).read(t.MATCHES)


def _load_team_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    read = open_silver(spark, data_dir).read
    return with_squad_metrics(
        league_tables(read(t.MATCHES)), read(t.TEAM_MARKET_VALUES)
    )


def standings_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the league standings after each week of each season."""
    return standings.compute_weekly_standings(_matches(spark, data_dir))


def standings_restated(
    spark: SparkSession, data_dir: str, cut_off: datetime = DEFAULT_CUT_OFF
) -> DataFrame:
    """Return changes to the standings as of ``cut_off`` caused by late results and corrections."""
    cut_off_snapshot, current_snapshot = derive_silver_snapshots(
        open_bronze(spark, data_dir), cut_off
    )
    return standings.diff_restated_standings(
        cut_off_snapshot.read(t.MATCHES), current_snapshot.read(t.MATCHES), cut_off
    )


def season_over_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return teams that joined, left or stayed in each competition, with deltas for those that stayed."""
    return standings.compare_consecutive_seasons(_load_team_seasons(spark, data_dir))


def value_for_money(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each team's league position with its squad value rank."""
    return standings.compare_position_to_value_rank(_load_team_seasons(spark, data_dir))


def home_advantage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each team's home and away record with that of its league."""
    return results.compute_home_advantage(_matches(spark, data_dir))


def head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the head-to-head record for every pair of teams that have played each other."""
    return results.head_to_head(_matches(spark, data_dir))


def goals_calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate matches, results and goals by competition, season, month and weekday, with subtotals."""
    return results.compute_calendar_rollup(_matches(spark, data_dir))


def team_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's longest streaks and current form."""
    return form.compute_team_streaks(_matches(spark, data_dir))


def pre_match_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each match with both teams' pre-match form and previous-season squad value."""
    read = open_silver(spark, data_dir, reused=[t.MATCHES]).read
    return form.compute_pre_match_form(read(t.MATCHES), read(t.TEAM_MARKET_VALUES))


def stadium_home_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the match count and home record for each stadium."""
    read = open_silver(
        spark, data_dir, reused=[t.MATCH_DOCUMENTS, t.STADIUM_HISTORY]
    ).read
    teams = resolve_display_names(read(t.TEAM_NAME_XREF))
    return grounds.compute_stadium_records(
        read(t.MATCHES), read(t.STADIUM_HISTORY), teams
    )


def stadium_move_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare a team's home results in the seasons before and after a stadium change."""
    read = open_silver(spark, data_dir).read
    return grounds.compute_stadium_move_effect(read(t.MATCHES), read(t.STADIUM_HISTORY))


def squad_value_at_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both teams' squad values as of the day before each match."""
    read = ParquetFolderReader(spark, data_dir).read
    matches = _matches(spark, data_dir)
    return squads.compute_squad_value_at_match(
        matches, read(t.PLAYER_VALUATIONS), read(t.CLUBS)
    )


def player_club_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's club history as validity periods."""
    return squads.compute_club_spells(
        ParquetFolderReader(spark, data_dir).read(t.PLAYER_VALUATIONS)
    )


def transfer_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the yearly count and market value of player transfers between competitions."""
    read = ParquetFolderReader(spark, data_dir).read
    return squads.compute_transfer_flows(
        squads.compute_club_spells(read(t.PLAYER_VALUATIONS)), read(t.CLUBS)
    )
