"""Build league tables by unpivoting matches to team results, then aggregating and ranking."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.football import DRAW_POINTS, WIN_POINTS, points, team_outcome
from touchline.operators.ordered import number_runs
from touchline.scratch import checkpoint

LEAGUE_SEASON_KEYS = ("competition", "season_id")
TEAM_SEASON_KEYS = (*LEAGUE_SEASON_KEYS, "team")

# SQL expressions for one match's contribution to each additive team metric.
RESULT_METRICS = {
    "wins": "int(goals_for > goals_against)",
    "draws": "int(goals_for = goals_against)",
    "losses": "int(goals_for < goals_against)",
    "goals_for": "goals_for",
    "goals_against": "goals_against",
}

_RANKING_COLUMNS = ("total_points", "goal_difference")

_UNPIVOT_SIDES_SQL = """
    stack(2, 'home', home_team, away_team, home_goals, away_goals,
             'away', away_team, home_team, away_goals, home_goals)
    AS (side, team, opponent, goals_for, goals_against)
"""


def unpivot_team_results(matches: DataFrame) -> DataFrame:
    """Unpivot each match into a home row and an away row in a single scan."""
    passthrough_sql = "* EXCEPT (home_team, away_team, home_goals, away_goals)"
    return matches.selectExpr(passthrough_sql, _UNPIVOT_SIDES_SQL).withColumns(
        {
            "outcome": team_outcome("goals_for", "goals_against"),
            "points": points("goals_for", "goals_against"),
        }
    )


def aggregate_results(
    results: DataFrame, keys: Sequence[str], weight: str = "1"
) -> DataFrame:
    """Aggregate ``unpivot_team_results`` output by ``keys``. A ``weight`` of -1 retracts a match."""
    agg_exprs = (
        F.expr(f"sum({weight} * {expr}) AS {name}")
        for name, expr in RESULT_METRICS.items()
    )
    return results.groupBy(*keys).agg(*agg_exprs)


def with_derived_totals(totals: DataFrame) -> DataFrame:
    """Add matches played, goal difference and total points to aggregated results."""
    return totals.selectExpr(
        "*",
        "wins + draws + losses AS matches_played",
        "goals_for - goals_against AS goal_difference",
        f"{WIN_POINTS} * wins + {DRAW_POINTS} * draws AS total_points",
    )


def with_positions(
    totals: DataFrame, partition_keys: Sequence[str] = LEAGUE_SEASON_KEYS
) -> DataFrame:
    """Add ``league_position`` as a dense rank by points, then goal difference.

    The friendlies table contains every team, so it is too large for a single window partition.
    """
    sort_order = [*map(F.desc, _RANKING_COLUMNS)]
    ranked = number_runs(
        checkpoint(totals),
        partition_keys,
        sort_order,
        {"league_position": _RANKING_COLUMNS},
    )
    return ranked.withColumn("league_position", F.expr("int(league_position)"))


def with_small_table_positions(
    totals: DataFrame, partition_keys: Sequence[str]
) -> DataFrame:
    """Like ``with_positions``, without the checkpoint, for tables that fit one window partition."""
    window = Window.partitionBy(*partition_keys).orderBy(*map(F.desc, _RANKING_COLUMNS))
    return totals.withColumn("league_position", F.dense_rank().over(window))


def compute_season_totals(matches: DataFrame) -> DataFrame:
    """Compute each team's unranked totals per competition and season."""
    return with_derived_totals(
        aggregate_results(unpivot_team_results(matches), TEAM_SEASON_KEYS)
    )


def league_tables(matches: DataFrame) -> DataFrame:
    """Build the ranked league table for each competition and season."""
    return with_positions(compute_season_totals(matches))
