"""Entry points that run the ratings and models on the tables in ``data_dir``.

Reusable models are saved to ``model_dir`` (the scratch directory by default), together with
their evaluation metrics and those of a naive baseline.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from touchline import tables as t
from touchline.config import DEFAULT_CUT_OFF
from touchline.gold.facts import with_squad_metrics
from touchline.gold.standings import compute_season_totals
from touchline.models import colley, elo, goals, outcome, player_value, team_seasons
from touchline.models.registry import ModelStore
from touchline.silver.derived import open_silver
from touchline.sources.parquet import ParquetFolderReader

_CURRENT_SEASON = "2025"
_FINISHED_SEASON = "2024"


def _build_team_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    read = open_silver(spark, data_dir).read
    return with_squad_metrics(
        compute_season_totals(read(t.MATCHES)), read(t.TEAM_MARKET_VALUES)
    )


def elo_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute team Elo ratings match by match within each competition."""
    return elo.compute_elo_ratings(open_silver(spark, data_dir).read(t.MATCHES))


def schedule_adjusted_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Colley ratings across all teams in a season, adjusted for strength of schedule."""
    return colley.compute_colley_ratings(open_silver(spark, data_dir).read(t.MATCHES))


def match_outcome_model(
    spark: SparkSession,
    data_dir: str,
    season: str = _CURRENT_SEASON,
    model_dir: str | None = None,
) -> DataFrame:
    """Predict home win, draw and away win probabilities for every match in ``season``."""
    read = open_silver(spark, data_dir, reused=[t.MATCHES]).read
    store = ModelStore(spark, model_dir)
    return outcome.train_and_score(
        read(t.MATCHES), read(t.TEAM_MARKET_VALUES), season, store
    )


def expected_goals_model(
    spark: SparkSession,
    data_dir: str,
    season: str = _CURRENT_SEASON,
    model_dir: str | None = None,
) -> DataFrame:
    """Predict both teams' expected goals per match in ``season``, using only earlier seasons."""
    matches = open_silver(spark, data_dir, reused=[t.MATCHES]).read(t.MATCHES)
    return goals.train_and_score(matches, season, ModelStore(spark, model_dir))


def season_points_forecast(
    spark: SparkSession,
    data_dir: str,
    season: str = _FINISHED_SEASON,
    cut_off: datetime = DEFAULT_CUT_OFF,
) -> DataFrame:
    """Forecast each team's final points in ``season`` as of ``cut_off``."""
    matches = open_silver(spark, data_dir, reused=[t.MATCHES]).read(t.MATCHES)
    return goals.forecast_points(matches, season, cut_off)


def points_from_value_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress points per match on log squad value for each competition."""
    return team_seasons.points_from_value(_build_team_seasons(spark, data_dir))


def player_value_forecast(
    spark: SparkSession,
    data_dir: str,
    season: str = _CURRENT_SEASON,
    model_dir: str | None = None,
) -> DataFrame:
    """Forecast each player's value in ``season`` from their age and earlier valuations."""
    reader = ParquetFolderReader(spark, data_dir)
    return player_value.train_and_score(reader, season, ModelStore(spark, model_dir))


def team_season_clusters(
    spark: SparkSession, data_dir: str, clusters: int = 5
) -> DataFrame:
    """Cluster team seasons across all leagues by attack, defence, squad value and age."""
    return team_seasons.cluster_team_seasons(
        _build_team_seasons(spark, data_dir), clusters
    )
