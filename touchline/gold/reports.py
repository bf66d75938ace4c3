"""Denormalized views of the star schema for dashboards."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline import tables as t
from touchline.gold.dimensions import build_team_role_views
from touchline.gold.standings import TEAM_SEASON_KEYS
from touchline.operators.joins import skew_join
from touchline.silver.market_values import SQUAD_METRIC_COLUMNS
from touchline.store.table import TableReader


def build_match_report(gold: TableReader) -> DataFrame:
    """Denormalize matches, looking up team names in the two role-playing views of ``dim_team``."""
    home_teams, away_teams = build_team_role_views(gold.read(t.DIM_TEAM)).values()
    home_names = home_teams.selectExpr(
        "home_team_key", "display_name AS home_display_name"
    )
    away_names = away_teams.selectExpr(
        "away_team_key", "display_name AS away_display_name"
    )
    capacities = gold.read(t.DIM_STADIUM).select("stadium_key", "capacity")
    # Safe to broadcast: seasons are four-digit years, so there are at most 9000 rows.
    seasons = F.broadcast(gold.read(t.DIM_SEASON).select("season_key", "season_label"))
    dates = gold.read(t.DIM_DATE).select("date_key", "day_name")

    report = skew_join(gold.read(t.FCT_MATCH), home_names, ["home_team_key"])
    report = skew_join(report, away_names, ["away_team_key"])
    report = skew_join(report, capacities, ["stadium_key"])
    return (
        skew_join(report, dates, ["date_key"])
        .join(seasons, "season_key", "left")
        .selectExpr(
            "match_id",
            "competition",
            "season_label",
            "date_key",
            "day_name",
            "home_display_name",
            "away_display_name",
            "home_goals",
            "away_goals",
            "stadium_name",
            "capacity",
        )
    )


def build_league_report(gold: TableReader) -> DataFrame:
    """Return all league tables with display names, squad metrics and each team's home stadium."""
    team_names = gold.read(t.DIM_TEAM).select("team_key", "display_name")
    home_stadiums = (
        gold.read(t.FCT_MATCH)
        .selectExpr("competition", "season_id", "home_team AS team", "stadium_name")
        .distinct()
    )
    metric_columns = [
        name for name in t.LEAGUE_TABLE_COLUMNS if name not in TEAM_SEASON_KEYS
    ]
    return (
        skew_join(gold.read(t.FCT_TEAM_SEASON), team_names, ["team_key"])
        .join(home_stadiums, list(TEAM_SEASON_KEYS), "left")
        .selectExpr(
            *TEAM_SEASON_KEYS,
            "display_name",
            *metric_columns,
            *SQUAD_METRIC_COLUMNS,
            "stadium_name",
        )
    )
