"""Queries that build a single gold table from the silver layer of ``data_dir`` and read it back."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from touchline import tables as t
from touchline.gold.reports import build_match_report
from touchline.gold.standings import unpivot_team_results
from touchline.plans.gold_load import load_gold
from touchline.silver.derived import open_silver
from touchline.store.layer import Snapshot
from touchline.store.table import Table
from touchline.warehouse import Warehouse

# Silver tables that are read more than once when building the facts and their dimensions.
_SHARED_FACT_INPUTS = (t.MATCH_DOCUMENTS, t.MATCHES, t.TEAMS)


def _build_gold_snapshot(
    spark: SparkSession,
    data_dir: str,
    table: Table,
    reused_tables: Sequence[Table] = (),
) -> Snapshot:
    return load_gold(
        Warehouse.scratch(spark), [table], open_silver(spark, data_dir, reused_tables)
    )


def dim_team(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the team dimension with consecutive surrogate keys."""
    return _build_gold_snapshot(spark, data_dir, t.DIM_TEAM).read(t.DIM_TEAM)


def dim_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the season dimension with labels such as '2023/24'."""
    return _build_gold_snapshot(spark, data_dir, t.DIM_SEASON).read(t.DIM_SEASON)


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension, covering the first match date through the last."""
    return _build_gold_snapshot(spark, data_dir, t.DIM_DATE).read(t.DIM_DATE)


def dim_stadium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the stadium dimension with validity years and a current-record flag."""
    return _build_gold_snapshot(spark, data_dir, t.DIM_STADIUM).read(t.DIM_STADIUM)


def fct_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the match fact table with dimension keys, points and the stadium for that season."""
    return _build_gold_snapshot(spark, data_dir, t.FCT_MATCH, _SHARED_FACT_INPUTS).read(
        t.FCT_MATCH
    )


def fct_team_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the league table for each competition and season, including squad metrics."""
    return _build_gold_snapshot(
        spark, data_dir, t.FCT_TEAM_SEASON, [t.MATCH_DOCUMENTS]
    ).read(t.FCT_TEAM_SEASON)


def match_report_by_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the flat match report. ``dim_home_team`` and ``dim_away_team`` are exposed as SQL views."""
    return build_match_report(
        _build_gold_snapshot(spark, data_dir, t.FCT_MATCH, _SHARED_FACT_INPUTS)
    )


def team_match_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one result row per team per match."""
    return unpivot_team_results(
        open_silver(spark, data_dir).read(t.MATCHES)
    ).selectExpr(
        "match_id",
        "side",
        "competition",
        "season_id",
        "match_date",
        "team",
        "opponent",
        "goals_for",
        "goals_against",
        "outcome",
        "points",
    )
