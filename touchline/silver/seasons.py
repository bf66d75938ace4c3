"""Build the seasons table from the match feed and the valuations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions.text import season_id
from touchline.operators.merge import insert_if_absent


def extract_seasons(raw_matches: DataFrame, raw_club_values: DataFrame) -> DataFrame:
    """Return one row per parseable season in either table, with its start and end year."""
    return (
        raw_matches.select("season")
        .unionByName(raw_club_values.select("season"))
        .distinct()
        .select(season_id("season").alias("season_id"))
        .filter("season_id IS NOT NULL")
        .selectExpr(
            "season_id",
            "int(season_id) AS start_year",
            "int(season_id) + 1 AS end_year",
        )
        .distinct()
    )


def insert_new_seasons(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Insert seasons that do not exist yet."""
    return insert_if_absent(existing, incoming, ["season_id"])


def latest_season_id(seasons: DataFrame) -> Column:
    """Return the id of the latest season, treated as in progress, as a scalar subquery."""
    return seasons.agg(F.max("season_id")).scalar()
