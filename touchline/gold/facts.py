"""The two fact tables: one row per match, and one row per team, competition and season."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.dates import start_year, utc_date
from touchline.functions.football import points
from touchline.functions.names import canonical_name
from touchline.gold.standings import TEAM_SEASON_KEYS, league_tables
from touchline.operators.bundles import assign_keys_in_buckets, join_roles_in_buckets
from touchline.operators.intervals import join_valid_period
from touchline.operators.joins import skew_join
from touchline.operators.keys import assign_keys
from touchline.scratch import stage
from touchline.silver.market_values import SQUAD_METRIC_COLUMNS
from touchline.silver.matches import (
    FIXTURE_COLUMNS,
    SCORE_COLUMNS,
    build_league_buckets,
)
from touchline.silver.stadiums import TENANCY_PERIOD


def with_home_stadium(df: DataFrame, stadiums: DataFrame) -> DataFrame:
    """Add the stadium that ``home_team`` used in the start year of ``season_id``, if any."""
    with_start_year = df.withColumn("_start_year", start_year("season_id"))
    home_stadiums = stadiums.withColumnRenamed("team", "home_team")
    tenancy = replace(TENANCY_PERIOD, owner="home_team")
    return join_valid_period(
        with_start_year, home_stadiums, tenancy, "_start_year"
    ).drop("_start_year")


def with_squad_metrics(team_seasons: DataFrame, market_values: DataFrame) -> DataFrame:
    """Add the squad's value, size and mean age, where available."""
    join_keys = ["team", "season_id"]
    return skew_join(
        team_seasons,
        market_values.selectExpr(*join_keys, *SQUAD_METRIC_COLUMNS),
        join_keys,
    )


def _select_team_keys(dim_team: DataFrame) -> DataFrame:
    return dim_team.selectExpr("canonical_name AS team", "team_key")


def _with_season_key(df: DataFrame, dim_season: DataFrame) -> DataFrame:
    # Safe to broadcast: season IDs are four-digit years, so there are at most 9000 rows.
    return df.join(
        F.broadcast(dim_season.select("season_id", "season_key")), "season_id", "left"
    )


def match_facts(
    matches: DataFrame,
    dim_team: DataFrame,
    dim_season: DataFrame,
    dim_stadium: DataFrame,
) -> DataFrame:
    """Build one row per match, with dimension keys, points and a surrogate key in kick-off order.

    All joins are outer joins, so a missing dimension row produces a null key that fails the
    constraint checks instead of silently dropping the match.
    """
    stadiums = dim_stadium.withColumn("team", canonical_name("team_name")).selectExpr(
        "team", "stadium_key", "stadium_name", "opened_date", "closed_date"
    )
    # Resolve keys and stadiums on a narrow projection so the matches are shuffled only once.
    buckets = build_league_buckets(
        matches.selectExpr("match_id", *FIXTURE_COLUMNS, *SCORE_COLUMNS)
    )
    stack_expr = "stack(2, home_team, away_team) AS home_team"
    bucket_teams = stage(
        buckets.rows.selectExpr("_bundle", "season_id", stack_expr).distinct()
    )
    team_lookup = with_home_stadium(bucket_teams, stadiums).withColumnRenamed(
        "home_team", "team"
    )
    team_lookup = skew_join(team_lookup, _select_team_keys(dim_team), ["team"])
    facts = assign_keys_in_buckets(
        buckets.rows, "match_key", ["match_date", "match_id"]
    )
    role_columns = {
        "home": ["team_key", "stadium_key", "stadium_name"],
        "away": ["team_key"],
    }
    facts = join_roles_in_buckets(
        facts, team_lookup, "team", role_columns
    ).withColumnsRenamed(
        {"home_stadium_key": "stadium_key", "home_stadium_name": "stadium_name"}
    )
    return _with_season_key(facts, dim_season).withColumns(
        {
            "date_key": utc_date("match_date"),
            "total_goals": F.expr("bigint(home_goals) + away_goals"),
            "home_points": points("home_goals", "away_goals"),
            "away_points": points("away_goals", "home_goals"),
        }
    )


def team_season_facts(
    matches: DataFrame,
    market_values: DataFrame,
    dim_team: DataFrame,
    dim_season: DataFrame,
) -> DataFrame:
    """Build the team-season facts: league standings with dimension keys and squad metrics."""
    facts = with_squad_metrics(league_tables(matches), market_values)
    facts = skew_join(facts, _select_team_keys(dim_team), ["team"])
    return _with_season_key(
        assign_keys(facts, "team_season_key", TEAM_SEASON_KEYS), dim_season
    )
