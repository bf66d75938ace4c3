"""Tests that forecasts beat a naive baseline on held-out data and are free of target leakage."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.helpers import (
    FakeTableReader,
    assert_matches_sql,
    create_df,
    rows,
    fetch_crosscheck_records,
)
from touchline import tables as t
from touchline.config import DEFAULT_CUT_OFF
from touchline.models import goals, outcome, player_value, queries, team_seasons
from touchline.models.linear import LinearModel, fit_classifier, fit_regression
from touchline.models.registry import ModelStore
from touchline.silver.derived import open_silver
from touchline.sources.parquet import ParquetFolderReader


@pytest.fixture(scope="module")
def training_matches(medium_dir):
    return pd.DataFrame(fetch_crosscheck_records(medium_dir, "silver_matches")).query(
        "season_id < '2025'"
    )


@pytest.fixture(scope="module")
def odd_silver(spark, odd_dir):
    return open_silver(spark, odd_dir, reused=[t.MATCHES, t.TEAM_MARKET_VALUES])


def with_modified_scores(matches, condition):
    return matches.withColumn("home_goals", F.expr(f"IF({condition}, 7, home_goals)"))


def root_mean_square(errors):
    return np.sqrt(np.mean(np.square(errors)))


def test_outcome_model_beats_class_prior_baseline(
    spark, medium_dir, training_matches, tmp_path
):
    scored = queries.match_outcome_model(
        spark, medium_dir, model_dir=str(tmp_path)
    ).toPandas()
    probabilities = scored[["p_home", "p_draw", "p_away"]].to_numpy()
    log_loss = -np.log(
        probabilities[scored.index, scored.result.map("HDA".index)]
    ).mean()
    class_priors = training_matches.result.value_counts(normalize=True)
    baseline_loss = -np.log(scored.result.map(class_priors)).mean()

    assert probabilities.min() > 0 and np.allclose(probabilities.sum(axis=1), 1)
    assert log_loss <= 0.985 * baseline_loss
    expected = {
        "matches": len(scored),
        "loss": log_loss,
        "baseline_loss": baseline_loss,
    }
    assert ModelStore(spark, str(tmp_path)).scores() == pytest.approx(expected)


def test_saved_outcome_model_ignores_same_day_results(spark, odd_silver):
    matches = odd_silver.read(t.MATCHES)
    market_values = odd_silver.read(t.TEAM_MARKET_VALUES)
    store = ModelStore(spark)
    scored = outcome.train_and_score(matches, market_values, "2025", store)

    (latest_micros,) = matches.selectExpr("unix_micros(max(match_date))").first()
    modified_matches = with_modified_scores(
        matches, f"unix_micros(match_date) = {latest_micros}"
    )
    features = outcome.build_match_features(modified_matches, market_values).where(
        "season_id = '2025'"
    )
    loaded_model = LinearModel(**store.parameters())
    assert rows(outcome.predict_outcomes(features, loaded_model)) == rows(scored)


def test_goal_model_beats_mean_goals_baseline(
    spark, medium_dir, training_matches, tmp_path
):
    scored = queries.expected_goals_model(
        spark, medium_dir, model_dir=str(tmp_path)
    ).toPandas()
    observed = scored[["home_goals", "away_goals"]].to_numpy()

    def poisson_loss(predicted):
        return np.mean(
            observed * np.log(np.maximum(observed, 1) / predicted)
            - observed
            + predicted
        )

    model_loss = poisson_loss(scored[["expected_home", "expected_away"]].to_numpy())
    baseline_loss = poisson_loss(
        training_matches[["home_goals", "away_goals"]].mean().to_numpy()
    )
    assert model_loss <= 0.98 * baseline_loss
    expected = {
        "matches": len(scored),
        "loss": model_loss,
        "baseline_loss": baseline_loss,
    }
    assert ModelStore(spark, str(tmp_path)).scores() == pytest.approx(expected)


def test_saved_goal_model_ignores_held_out_season(spark, odd_silver):
    matches = odd_silver.read(t.MATCHES)
    store = ModelStore(spark)
    columns = ["match_id", "expected_home", "expected_away"]
    scored = rows(
        goals.train_and_score(matches, "2025", ModelStore(spark)).select(columns)
    )
    goals.train_and_score(
        with_modified_scores(matches, "season_id = '2025'"), "2025", store
    )

    rescored = goals.GoalModel.load(store).predict(matches.where("season_id = '2025'"))
    assert rows(rescored.select(columns)) == scored
    assert all(
        0 < prediction < np.inf
        for _, *predictions in scored
        for prediction in predictions
    )


def test_points_forecast_beats_points_per_game_baseline(spark, medium_dir):
    teams = queries.season_points_forecast(spark, medium_dir).toPandas()
    baseline_points = teams.points_so_far * (1 + teams.remaining / teams.played)
    standings = pd.DataFrame(
        fetch_crosscheck_records(medium_dir, "league_tables")
    ).query("season_id == '2024'")
    joined = teams.merge(standings, on=["competition", "team"], how="left")

    assert (joined.final_points == joined.total_points).all()
    assert (joined.played + joined.remaining == joined.matches_played).all()
    assert (
        (teams.forecast_points - teams.points_so_far)
        .between(0, 3 * teams.remaining)
        .all()
    )
    rmse = root_mean_square(teams.forecast_points - teams.final_points)
    assert rmse <= 0.95 * root_mean_square(baseline_points - teams.final_points)


def test_points_forecast_ignores_scores_after_cut_off(odd_silver):
    matches = odd_silver.read(t.MATCHES)
    modified_matches = with_modified_scores(
        matches, f"match_date >= TIMESTAMP '{DEFAULT_CUT_OFF}'"
    )
    original_forecast, modified_forecast = (
        rows(goals.forecast_points(df, "2024", DEFAULT_CUT_OFF).drop("final_points"))
        for df in (matches, modified_matches)
    )
    assert original_forecast and original_forecast == modified_forecast


def test_player_value_model_ignores_future_valuations(spark, odd_dir):
    reader = ParquetFolderReader(spark, odd_dir)
    snapshot = {table: rows(reader.read(table)) for table in (t.PLAYERS, t.CLUBS)}
    valuations = reader.read(t.PLAYER_VALUATIONS)
    snapshot[t.PLAYER_VALUATIONS] = rows(
        valuations.where("valuation_date < '2025-08-01'")
    )
    predictions, snapshot_predictions = (
        rows(
            player_value.train_and_score(source, "2025", ModelStore(spark)).drop(
                "actual_value"
            )
        )
        for source in (reader, FakeTableReader(spark, snapshot))
    )
    assert predictions and predictions == [
        pytest.approx(row) for row in snapshot_predictions
    ]


def test_player_value_model_trains_on_old_seasons(spark):
    history = [(1, 2010, 100), (1, 2011, 300), (2, 2024, 7)]
    valuations = [
        (player_id, date(year, 9, 1), value, 1) for player_id, year, value in history
    ]
    reader = FakeTableReader(
        spark, {t.PLAYER_VALUATIONS: valuations, t.CLUBS: [(1, "A", "GB1")]}
    )
    predictions = player_value.train_and_score(reader, "2025", ModelStore(spark))
    assert rows(predictions) == [(2, 7, None, 21)]


def test_expected_points_are_monotonic_in_expected_goals(spark):
    goal_rates = create_df(
        spark, "own double", [(rate,) for rate in (0.01, 0.5, 1, 6, 10, 14, 2000)]
    )
    points = [
        value
        for _, value in rows(
            goal_rates.select("own", goals.expected_points("own", "0.5D"))
        )
    ]
    equal_rate_draw_prob = np.exp(-1) * np.i0(1)
    assert points == sorted(points) and points[-1] == 3
    assert points[1] == pytest.approx(
        1.5 * (1 - equal_rate_draw_prob) + equal_rate_draw_prob
    )


def test_goal_model_uses_high_scores_but_downweights_extreme_outliers(spark):
    def fit_attack_strength(score):
        matches = [("a", "b", n % 3, n % 2) for n in range(200)] + [
            ("c", "b", score, 0)
        ]
        schema = "home_team string, away_team string, home_goals int, away_goals int"
        model = goals.GoalModel.fit(create_df(spark, schema, matches))
        return model.strengths.where("team = 'c'").first().attack

    assert fit_attack_strength(13) > 1.1 and fit_attack_strength(
        10**9
    ) == pytest.approx(1, abs=1e-3)


@pytest.mark.parametrize(
    ("labels", "expected"),
    [([], [1 / 3] * 3), ([2], [0.25, 0.25, 0.5]), ([0, 2], [0.4, 0.2, 0.4])],
)
def test_unseen_class_gets_only_smoothing_probability(spark, labels, expected):
    examples = create_df(spark, "y int, x int", [(label, 1) for label in labels])
    model = fit_classifier(examples, {"x": "x"}, "y", classes=3)
    (probabilities,) = rows(
        create_df(spark, "x int", [(1,)]).select(*model.probabilities())
    )
    assert probabilities == pytest.approx(expected)


def test_predictions_are_finite_for_extreme_logits_and_empty_training_set(spark):
    outlier_df = create_df(spark, "x double", [(1e9,)])
    model = LinearModel({"x": "x"}, [[-1.0], [1.0]], [0.0, 0.0], examples=8)
    assert rows(outlier_df.select(*model.probabilities())) == [(0.1, 0.9)]
    untrained_model = fit_regression(outlier_df.limit(0), {"x": "x"}, "x")
    assert rows(outlier_df.select(untrained_model.prediction())) == [(0,)]


def test_points_from_value_matches_sql(spark, data_dir):
    regressions = queries.points_from_value_model(spark, data_dir)
    assert_matches_sql(regressions, data_dir, "points_from_value")


def test_clusters_have_low_inertia_and_correct_centroid_distances(spark, medium_dir):
    seasons = pd.DataFrame(fetch_crosscheck_records(medium_dir, "valued_league_tables"))
    seasons = seasons.query("matches_played >= 10").drop(columns="squad_size").dropna()
    clustered = seasons.merge(
        queries.team_season_clusters(spark, medium_dir).toPandas(), how="outer"
    )
    features = clustered[["goals_for", "goals_against"]].div(
        clustered.matches_played, axis=0
    )
    features["wealth"] = np.log(clustered.market_value_eur)
    features["age"] = clustered.avg_player_age.map(float)
    scaled = (features - features.mean()) / features.std(ddof=0)
    distances = np.linalg.norm(
        scaled - scaled.groupby(clustered.cluster_no).transform("mean"), axis=1
    )

    assert set(clustered.cluster_no) == set(range(5))
    assert np.allclose(clustered.distance, distances)
    assert np.square(distances).sum() <= 0.55 * np.square(scaled).to_numpy().sum()


@pytest.mark.parametrize("scored", [[], [10], [10, 10, 20]])
def test_clustering_handles_fewer_distinct_seasons_than_clusters(spark, scored):
    defaults = {
        "matches_played": 10,
        "goals_against": 5,
        "market_value_eur": 1,
        "avg_player_age": 25,
    }
    seasons = create_df(
        spark, t.FCT_TEAM_SEASON.schema, [defaults | {"goals_for": n} for n in scored]
    )
    assignments = rows(
        team_seasons.cluster_team_seasons(seasons, 5).select("cluster_no", "distance")
    )
    assert [distance for _, distance in assignments] == [0] * len(scored)
    assert len(set(assignments)) == len(set(scored))
