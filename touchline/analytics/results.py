"""Match result aggregations by venue, opponent and calendar period."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.dates import day_name, month_name, season_label, utc_date
from touchline.gold.standings import (
    LEAGUE_SEASON_KEYS,
    TEAM_SEASON_KEYS,
    unpivot_team_results,
)
from touchline.operators.joins import skew_join
from touchline.scratch import checkpoint


def compute_home_advantage(matches: DataFrame) -> DataFrame:
    """Compute home minus away points per match for each team and its league, by season."""
    agg_exprs = {
        "home_played": "count_if(side = 'home')",
        "home_points": "sum(IF(side = 'home', points, 0))",
        "away_played": "count_if(side = 'away')",
        "away_points": "sum(IF(side = 'away', points, 0))",
    }
    advantage = (
        "try_divide(home_points, home_played) - try_divide(away_points, away_played)"
    )
    teams = checkpoint(
        unpivot_team_results(matches)
        .groupBy(*TEAM_SEASON_KEYS)
        .agg(*(F.expr(f"{expr} AS {name}") for name, expr in agg_exprs.items()))
    )
    leagues = (
        teams.groupBy(*LEAGUE_SEASON_KEYS)
        .agg(*(F.expr(f"sum({name}) AS {name}") for name in agg_exprs))
        .selectExpr(*LEAGUE_SEASON_KEYS, f"{advantage} AS league_advantage")
    )
    return skew_join(
        teams.selectExpr("*", f"{advantage} AS advantage"), leagues, LEAGUE_SEASON_KEYS
    )


def head_to_head(matches: DataFrame) -> DataFrame:
    """Compute the record for each pair of teams that have met. ``team_a`` sorts first by name."""
    return (
        unpivot_team_results(matches)
        .filter("team < opponent")
        .groupBy(F.expr("team AS team_a"), F.expr("opponent AS team_b"))
        .agg(
            F.expr("count(*) AS meetings"),
            F.expr("count_if(outcome = 'W') AS a_wins"),
            F.expr("count_if(outcome = 'D') AS draws"),
            F.expr("count_if(outcome = 'L') AS b_wins"),
            F.expr("sum(goals_for) AS a_goals"),
            F.expr("sum(goals_against) AS b_goals"),
            F.expr("max(struct(match_date, match_id)).match_id AS last_match_id"),
        )
    )


def compute_calendar_rollup(matches: DataFrame) -> DataFrame:
    """Roll up matches, results and goals by competition, season, month and weekday."""
    levels = ("competition", "season_label", "month_name", "day_name")
    measures = {
        "matches": "count(*)",
        "home_wins": "count_if(result = 'H')",
        "draws": "count_if(result = 'D')",
        "away_wins": "count_if(result = 'A')",
        "goals": "sum(bigint(home_goals) + away_goals)",
    }
    label_columns = {
        "season_label": season_label("season_id"),
        "month_name": month_name("day"),
        "day_name": day_name("day"),
    }
    # Pre-aggregate by day, because the rollup duplicates its input once per level.
    return (
        matches.groupBy("competition", "season_id", utc_date("match_date").alias("day"))
        .agg(*(F.expr(f"{expr} AS {name}") for name, expr in measures.items()))
        .withColumns(label_columns)
        .rollup(*levels)
        .agg(
            F.expr(f"{len(levels)} - bit_count(grouping_id()) AS depth"),
            *(F.expr(f"sum({name}) AS {name}") for name in measures),
        )
        .selectExpr(
            "depth",
            *(f"coalesce({level}, 'ALL') AS {level}" for level in levels),
            *measures,
            "goals / matches AS goals_per_match",
        )
    )
