"""Home performance by stadium.

A team has one stadium per season, so matches are aggregated by season before the stadium lookup.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.dates import utc_date
from touchline.functions.football import points
from touchline.gold.facts import with_home_stadium
from touchline.operators.joins import skew_join
from touchline.scratch import checkpoint


def compute_stadium_records(
    matches: DataFrame, stadium_history: DataFrame, teams: DataFrame
) -> DataFrame:
    """Aggregate matches, home wins and goals per stadium, including stadiums with no matches."""
    count_columns = ("matches", "home_wins", "goals")
    season_stats = matches.groupBy("home_team", "season_id").agg(
        F.expr("count(*) AS matches"),
        F.expr("count_if(result = 'H') AS home_wins"),
        F.expr("sum(bigint(home_goals) + away_goals) AS goals"),
        utc_date("min(match_date)").alias("first_date"),
        utc_date("max(match_date)").alias("last_date"),
    )
    stadium_stats = (
        with_home_stadium(checkpoint(season_stats), stadium_history)
        .groupBy(F.expr("home_team AS team"), "stadium_name")
        .agg(
            *(F.expr(f"sum({name}) AS {name}") for name in count_columns),
            F.expr("min(first_date) AS first_date"),
            F.expr("max(last_date) AS last_date"),
        )
    )
    team_names = teams.selectExpr("canonical_name AS team", "display_name AS team_name")
    stadiums = stadium_history.join(stadium_stats, ["team", "stadium_name"], "left")
    return skew_join(stadiums, team_names, ["team"]).selectExpr(
        "team_name",
        "stadium_name",
        "capacity",
        "closed_date IS NULL AS is_current",
        *(f"coalesce({name}, 0) AS {name}" for name in count_columns),
        "first_date",
        "last_date",
    )


def compute_stadium_move_effect(
    matches: DataFrame, stadium_history: DataFrame
) -> DataFrame:
    """Compare home points per match in the seasons just before and after a stadium change."""
    season_stats = matches.groupBy("competition", "home_team", "season_id").agg(
        F.avg(points("home_goals", "away_goals")).alias("points")
    )
    previous_season_expr = (
        "lag(struct(season_id, stadium_name, capacity, points)) "
        "OVER (PARTITION BY competition, home_team ORDER BY season_id)"
    )
    return (
        with_home_stadium(checkpoint(season_stats), stadium_history)
        .withColumn("before", F.expr(previous_season_expr))
        .filter(
            "int(before.season_id) + 1 = int(season_id) AND before.stadium_name != stadium_name"
        )
        .selectExpr(
            "competition",
            "home_team AS team",
            "season_id",
            "before.stadium_name AS old_stadium",
            "stadium_name AS new_stadium",
            "capacity - before.capacity AS capacity_change",
            "before.points AS points_before",
            "points AS points_after",
        )
    )
