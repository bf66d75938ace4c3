"""Predict home win, draw or away win using only data available before the match day."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.analytics.form import get_previous_season_values
from touchline.concurrency import run_concurrently
from touchline.functions.dates import utc_date
from touchline.gold.standings import unpivot_team_results
from touchline.models.linear import LinearModel, fit_classifier
from touchline.models.registry import ModelStore
from touchline.operators.joins import join_roles, disable_broadcast
from touchline.scratch import stage

_PROBABILITY_COLUMNS = {"H": "p_home", "D": "p_draw", "A": "p_away"}
_LABEL = f"instr('{''.join(_PROBABILITY_COLUMNS)}', result) - 1"

_FEATURES = {
    "margin_gap": "home_margin - away_margin",
    "margin_distance": "abs(home_margin - away_margin)",
    # Bounded with tanh so that one mistyped valuation cannot outweigh a season of results.
    "value_gap": "tanh(ln(home_previous_value / away_previous_value) / 2)",
}

# Smooth each team's mean margin towards zero with a prior of this many draws.
_PRIOR_MATCHES = 10

# Soft cap: larger margins are dampened, as they say little more about strength than a clear win.
_MAX_GOAL_MARGIN = 4


def build_match_features(matches: DataFrame, market_values: DataFrame) -> DataFrame:
    """Return both teams' mean goal margin on prior days and previous-season value per match."""
    sides = ["home", "away"]
    dated_matches = matches.withColumn("day", utc_date("match_date"))
    goal_diff = "goals_for - goals_against"
    margin = f"sign({goal_diff}) * {_MAX_GOAL_MARGIN} * asinh(abs({goal_diff}) / {_MAX_GOAL_MARGIN})"
    # With one row per team and day, window partitions are bounded by the number of days.
    prior_days = "OVER (PARTITION BY team ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    mean_margin = f"sum(sum({margin})) {prior_days} / (sum(count(*)) {prior_days} + {_PRIOR_MATCHES})"
    team_form = (
        unpivot_team_results(dated_matches)
        .groupBy("team", "day")
        .agg(F.expr(f"coalesce({mean_margin}, 0) AS margin"))
    )
    features = join_roles(
        dated_matches, disable_broadcast(team_form), "team", sides, ["day"]
    )
    features = join_roles(
        features,
        get_previous_season_values(market_values),
        "team",
        sides,
        ["season_id"],
    )
    feature_cols = [
        f"{side}_{name}" for side in sides for name in ("margin", "previous_value")
    ]
    return features.selectExpr("match_id", "season_id", "result", *feature_cols)


def predict_outcomes(features: DataFrame, model: LinearModel) -> DataFrame:
    """Return the three outcome probabilities for each row from ``build_match_features``."""
    probabilities = dict(zip(_PROBABILITY_COLUMNS.values(), model.probabilities()))
    return features.withColumns(probabilities).selectExpr(
        "match_id", "result", *probabilities
    )


def train_and_score(
    matches: DataFrame, market_values: DataFrame, season: str, store: ModelStore
) -> DataFrame:
    """Train on the seasons before ``season`` and predict its matches.

    Saves the model with its log loss and that of a baseline predicting the class frequencies.
    """
    training_matches = matches.filter(F.col("season_id") < season)

    def train() -> LinearModel:
        # Seasons can overlap in time, so build features without the scored one to avoid leakage.
        training_features = stage(build_match_features(training_matches, market_values))
        return fit_classifier(
            training_features, _FEATURES, _LABEL, classes=len(_PROBABILITY_COLUMNS)
        )

    test_features = build_match_features(matches, market_values).filter(
        F.col("season_id") == season
    )
    model, staged_features = run_concurrently(
        matches.sparkSession, train, partial(stage, test_features)
    )
    predictions = predict_outcomes(staged_features, model)

    class_frequencies = ", ".join(
        f"avg(int(result = '{result}'))" for result in _PROBABILITY_COLUMNS
    )
    scores = predictions.withColumn(
        "shares", training_matches.selectExpr(f"array({class_frequencies})").scalar()
    )
    scores = scores.selectExpr(
        "count(*) AS matches",
        f"-avg(ln(array({', '.join(_PROBABILITY_COLUMNS.values())})[{_LABEL}])) AS loss",
        f"-avg(ln(shares[{_LABEL}])) AS baseline_loss",
    )
    store.save(model.parameters(), scores)
    return predictions
