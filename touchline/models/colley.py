"""Colley ratings: per-season team ratings adjusted for strength of schedule.

For a team with n matches: (2 + n) * rating = 1 + (wins - losses) / 2 + sum of opponent ratings.
Friendlies connect the leagues, so each season is a single linear system that grows with the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.operators.joins import join_roles
from touchline.operators.keys import assign_keys
from touchline.operators.linear_system import solve
from touchline.scratch import stage

# Weight of the 0.5 prior rating, expressed as a number of matches.
_PRIOR_MATCHES = 2

# Each league is one solver cluster. Leagues with more teams than this are split into several.
_TEAMS_PER_CLUSTER = 100_000


def compute_colley_ratings(matches: DataFrame, tolerance: float = 1e-8) -> DataFrame:
    """Compute each team's ``rating`` per season, within ``tolerance`` of the exact solution."""
    head_to_head = stage(_aggregate_head_to_head(matches))
    teams = _index_team_seasons(head_to_head)
    # Solve for rating - 0.5, which cancels the constant 1 in each equation.
    equations = teams.selectExpr(
        "*", f"{_PRIOR_MATCHES} + matches_played AS diagonal", "lead / 2 AS constant"
    )
    edges = join_roles(
        head_to_head, teams, "team", ["own", "other"], ["season_id"]
    ).selectExpr(
        "own_unknown",
        "other_unknown",
        "-meetings AS weight",
        "own_cluster = other_cluster AS in_same_cluster",
    )
    off_diagonal = stage(edges).selectExpr(
        "stack(2, own_unknown, other_unknown, other_unknown, own_unknown) AS (unknown, neighbour)",
        "weight",
        "in_same_cluster",
    )
    # The matrix is diagonally dominant by the prior weight, so the residual bounds the error.
    solution = solve(equations, off_diagonal, max_residual=tolerance * _PRIOR_MATCHES)
    return teams.join(solution, "unknown").selectExpr(
        "season_id", "team", "matches_played", "0.5D + solution AS rating"
    )


def _aggregate_head_to_head(matches: DataFrame) -> DataFrame:
    """Aggregate by team pair, ignoring venue. ``lead`` is net wins for the first team by name."""
    net_wins_expr = (
        "sum(sign(home_goals - away_goals) * IF(home_team < away_team, 1, -1)) AS lead"
    )
    return matches.groupBy(
        "season_id",
        "competition",
        F.expr("least(home_team, away_team) AS own_team"),
        F.expr("greatest(home_team, away_team) AS other_team"),
    ).agg(F.expr("count(*) AS meetings"), F.expr(net_wins_expr))


def _index_team_seasons(head_to_head: DataFrame) -> DataFrame:
    """Assign each team-season an ``unknown`` index and cluster by its most-played competition."""
    unpivot_expr = "stack(2, own_team, lead, other_team, -lead) AS (team, lead)"
    teams = (
        head_to_head.selectExpr("season_id", "competition", "meetings", unpivot_expr)
        .groupBy("season_id", "team", "competition")
        .agg(F.expr("sum(meetings) AS meetings"), F.expr("sum(lead) AS lead"))
        .groupBy("season_id", "team")
        .agg(
            F.expr("sum(meetings) AS matches_played"),
            F.expr("sum(lead) AS lead"),
            F.expr("max(struct(meetings, competition)).competition AS league"),
        )
    )
    cluster_expr = (
        f"xxhash64(season_id, league, unknown DIV {_TEAMS_PER_CLUSTER}) AS cluster"
    )
    return assign_keys(teams, "unknown", ["season_id", "league", "team"]).selectExpr(
        "*", cluster_expr
    )
