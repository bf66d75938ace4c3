"""Dimension tables. Surrogate keys restart at 1 on every refresh."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.dates import day_name, month_name, season_label, utc_date
from touchline.operators.joins import skew_join
from touchline.operators.keys import assign_keys

# Maps each role-playing view of the team dimension to its foreign key column in the fact table.
ROLE_VIEWS = {"dim_home_team": "home_team_key", "dim_away_team": "away_team_key"}


def team_dimension(teams: DataFrame) -> DataFrame:
    """Build the team dimension, with surrogate keys ordered by ``team_id``."""
    return assign_keys(teams, "team_key", ["team_id"])


def build_team_role_views(dim_team: DataFrame) -> dict[str, DataFrame]:
    """Build role-playing team views for tools that allow only one relationship per table pair."""
    return {
        view: dim_team.withColumnRenamed("team_key", key)
        for view, key in ROLE_VIEWS.items()
    }


def build_team_role_queries(dim_team: str) -> dict[str, str]:
    """Build SQL for the role-playing views, which select from ``dim_team`` to stay in sync."""
    format_query = (
        f"SELECT team_key AS {{}}, * EXCEPT (team_key) FROM {dim_team}".format
    )
    return {view: format_query(key) for view, key in ROLE_VIEWS.items()}


def season_dimension(seasons: DataFrame) -> DataFrame:
    """Build the season dimension, with labels and surrogate keys in season order.

    Season IDs are four-digit years, so the collected array has at most 9000 elements.
    """
    return (
        seasons.selectExpr(
            "sort_array(collect_list(struct(season_id, start_year, end_year))) AS s"
        )
        .selectExpr("posexplode(s) AS (place, season)")
        .selectExpr("place + 1L AS season_key", "season.*")
        .withColumn("season_label", season_label("season_id"))
    )


def date_dimension(matches: DataFrame) -> DataFrame:
    """Build the date dimension from the first match to the last. Weeks are ISO; Sunday is day 0."""
    days = F.sequence(utc_date("min(match_date)"), utc_date("max(match_date)"))
    return (
        matches.agg(days.alias("days"))
        .selectExpr("explode(days) AS date_key")
        .withColumns(
            {"month_name": month_name("date_key"), "day_name": day_name("date_key")}
        )
        .selectExpr(
            "date_key",
            "year(date_key) AS year",
            "month(date_key) AS month",
            "day(date_key) AS day",
            "month_name",
            "day_name",
            "dayofweek(date_key) - 1 AS day_of_week",
            "dayofweek(date_key) IN (1, 7) AS is_weekend",
            "weekofyear(date_key) AS week_number",
            "quarter(date_key) AS quarter",
        )
    )


def stadium_dimension(history: DataFrame, teams: DataFrame) -> DataFrame:
    """Build the stadium dimension, with keys ordered by team display name and opening year."""
    team_names = teams.selectExpr("canonical_name AS team", "display_name AS team_name")
    stadiums = skew_join(history, team_names, ["team"]).selectExpr(
        "team_name",
        "stadium_name",
        "capacity",
        "opened_date",
        "closed_date",
        "closed_date IS NULL AS is_current",
    )
    order_by = ["team_name", F.asc_nulls_last("opened_date"), "stadium_name"]
    return assign_keys(stadiums, "stadium_key", order_by)
