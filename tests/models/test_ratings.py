from collections import defaultdict
from itertools import groupby
from operator import itemgetter

import numpy as np
import pytest

from tests.helpers import create_df, rows, settings, fetch_crosscheck_records
from touchline import tables as t
from touchline.models import colley, elo, queries
from touchline.scratch import stage
from touchline.silver.derived import open_silver


def compute_reference_elo(data_dir):
    histories = defaultdict(lambda: [1500.0])
    matches = fetch_crosscheck_records(data_dir, "silver_matches")
    for match in sorted(matches, key=itemgetter("match_date", "match_id")):
        home, away = (
            histories[match["competition"], match[s]]
            for s in ("home_team", "away_team")
        )
        expected_score = 1 / (1 + 10 ** ((away[-1] - home[-1] - 60) / 400))
        rating_delta = 20 * (
            {"H": 1, "D": 0.5, "A": 0}[match["result"]] - expected_score
        )
        home.append(home[-1] + rating_delta)
        away.append(away[-1] - rating_delta)
    return sorted((*key, len(h) - 1, h[-1], max(h)) for key, h in histories.items())


def assert_close(result, expected):
    approx_rows = [
        (row[:3], pytest.approx(row[3:], rel=1e-9, abs=1e-8)) for row in expected
    ]
    assert [(row[:3], row[3:]) for row in rows(result)] == approx_rows


def test_elo_matches_sequential_reference(spark, data_dir):
    assert_close(queries.elo_ratings(spark, data_dir), compute_reference_elo(data_dir))


def test_elo_is_unchanged_when_competition_spans_arrow_batches(spark, small_dir):
    matches = open_silver(spark, small_dir).read(t.MATCHES).repartition(5)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        assert_close(elo.compute_elo_ratings(matches), compute_reference_elo(small_dir))


def test_colley_ratings_solve_linear_system_per_season(spark, data_dir):
    expected, season_key = [], itemgetter("season_id")
    results = sorted(
        fetch_crosscheck_records(data_dir, "team_match_results"), key=season_key
    )
    for season, group in groupby(results, season_key):
        season_results = list(group)
        teams = sorted({result["team"] for result in season_results})
        matrix = 2 * np.eye(len(teams))
        rhs = np.ones(len(teams))
        for result in season_results:
            team_idx = teams.index(result["team"])
            opponent_idx = teams.index(result["opponent"])
            matrix[team_idx, [team_idx, opponent_idx]] += 1, -1
            rhs[team_idx] += {"W": 0.5, "D": 0, "L": -0.5}[result["outcome"]]
        ratings = zip(teams, matrix.diagonal() - 2, np.linalg.solve(matrix, rhs))
        expected += [(season, *rating) for rating in ratings]
    assert_close(queries.schedule_adjusted_ratings(spark, data_dir), expected)


def test_colley_stages_one_row_per_unordered_team_pair(spark, monkeypatch):
    staged_dfs = []
    monkeypatch.setattr(
        colley, "stage", lambda df: staged_dfs.append(stage(df)) or staged_dfs[-1]
    )
    columns = (
        "competition",
        "season_id",
        "home_team",
        "away_team",
        "home_goals",
        "away_goals",
    )
    results = [("a", "b", 2, 0), ("b", "a", 0, 1), ("b", "a", 1, 1)]
    matches = [dict(zip(columns, ("GB1", "2024", *result))) for result in results]

    ratings = colley.compute_colley_ratings(create_df(spark, t.MATCHES.schema, matches))
    assert_close(ratings, [("2024", "a", 3, 0.625), ("2024", "b", 3, 0.375)])
    assert {df.count() for df in staged_dfs} == {1}
