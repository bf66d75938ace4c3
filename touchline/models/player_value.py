"""Forecast a player's value one season ahead, as growth on the last known value."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.config import SEASON_PATTERN, Scope
from touchline.functions.dates import date_to_season
from touchline.models.linear import LinearModel, fit_regression
from touchline.models.registry import ModelStore
from touchline.scratch import stage
from touchline.sources.valuations import PLAYER_SEASON, season_valuations, with_age
from touchline.store.table import TableReader
from touchline.tables import CLUBS, PLAYER_VALUATIONS, PLAYERS

# Scaled offset from the typical peak age, saturating at implausible ages; null if age is unknown.
_PAST_PEAK = "tanh((age - 26) / 20)"

_FEATURES = {
    "past_peak": _PAST_PEAK,
    "past_peak_squared": f"pow({_PAST_PEAK}, 2)",
    "age_is_unknown": "age IS NULL",
    "last_growth": "ln(previous_value / earlier_value)",
    # A latest value far from the season's mean is often an error that the next valuation reverts.
    "above_season_level": "ln(previous_value) - season_level",
}

_HAS_VALUE = "market_value_in_eur > 0"


def build_value_transitions(reader: TableReader, scope: Scope) -> DataFrame:
    """Return each player's positive season value with the previous and next seasons' values."""
    valuations = reader.read(PLAYER_VALUATIONS)
    latest = season_valuations(valuations, reader.read(CLUBS), scope).filter(_HAS_VALUE)
    mean_log_values = (
        valuations.filter(_HAS_VALUE)
        .groupBy(date_to_season("valuation_date").alias("season_id"), "player_id")
        .agg(F.expr("avg(ln(market_value_in_eur)) AS season_level"))
    )

    def adjacent_season_value_sql(direction: str) -> str:
        return (
            "max(market_value_in_eur) OVER (PARTITION BY player_id ORDER BY int(season_id) "
            f"RANGE BETWEEN 1 {direction} AND 1 {direction})"
        )

    return with_age(
        latest.join(mean_log_values, list(PLAYER_SEASON)), reader.read(PLAYERS)
    ).selectExpr(
        "player_id",
        "int(season_id) + 1 AS target_year",
        "age",
        "season_level",
        f"{adjacent_season_value_sql('PRECEDING')} AS earlier_value",
        "market_value_in_eur AS previous_value",
        f"{adjacent_season_value_sql('FOLLOWING')} AS actual_value",
    )


def predict_values(transitions: DataFrame, model: LinearModel) -> DataFrame:
    """Return the ``predicted_value`` for each row from ``build_value_transitions``."""
    predicted_value = (F.col("previous_value") * F.exp(model.prediction())).alias(
        "predicted_value"
    )
    return transitions.select(
        "player_id", "previous_value", "actual_value", predicted_value
    )


def train_and_score(reader: TableReader, season: str, store: ModelStore) -> DataFrame:
    """Train on all transitions that ended before ``season`` and predict that season's values.

    Saves the model with its log-scale RMSE and that of a no-change baseline.
    """
    year = int(season)
    seasons = reader.read(PLAYER_VALUATIONS).select(
        date_to_season("valuation_date").alias("season_id")
    )
    prior_seasons = seasons.filter(
        f"season_id RLIKE '^{SEASON_PATTERN}$' AND season_id < '{year}'"
    )
    scope = Scope(
        (
            *sorted(season_id for (season_id,) in prior_seasons.distinct().collect()),
            season,
        )
    )
    transitions = stage(build_value_transitions(reader, scope))
    training_df = transitions.filter(
        f"target_year < {year} AND actual_value IS NOT NULL"
    )
    model = fit_regression(training_df, _FEATURES, "ln(actual_value / previous_value)")
    predictions = predict_values(transitions.filter(f"target_year = {year}"), model)
    scores = predictions.selectExpr(
        "count(actual_value) AS players",
        "sqrt(avg(pow(ln(predicted_value / actual_value), 2))) AS error",
        "sqrt(avg(pow(ln(previous_value / actual_value), 2))) AS baseline_error",
    )
    store.save(model.parameters(), scores)
    return predictions
