from datetime import date

import pytest

from tests.helpers import assert_matches_sql, create_df, rows, utc
from touchline.gold import queries
from touchline.gold.dimensions import date_dimension
from touchline.gold.standings import league_tables


@pytest.mark.parametrize(
    "query",
    [
        queries.dim_team,
        queries.dim_season,
        queries.dim_date,
        queries.dim_stadium,
        queries.fct_match,
        queries.fct_team_season,
        queries.match_report_by_role,
        queries.team_match_results,
    ],
)
def test_matches_reference_sql(query, data_dir, result):
    assert_matches_sql(result, data_dir, query.__name__)


def test_teams_tied_on_points_and_goal_difference_share_position(spark):
    schema = (
        "competition string, season_id string, "
        "home_team string, away_team string, home_goals int, away_goals int"
    )
    scores = [("a", "b", 1, 0), ("c", "d", 5, 4), ("e", "f", 0, 2)]
    standings_df = league_tables(
        create_df(spark, schema, [("GB1", "2024", *score) for score in scores])
    )
    positions = dict(rows(standings_df.select("team", "league_position")))
    assert positions == {"f": 1, "a": 2, "c": 2, "b": 3, "d": 3, "e": 4}


def test_date_dimension_uses_iso_weeks_and_calendar_years(spark):
    matches_df = create_df(spark, "match_date timestamp", [(utc("2023-01-01T23:00"),)])
    assert rows(date_dimension(matches_df)) == [
        (date(2023, 1, 1), 2023, 1, 1, "January", "Sunday", 0, True, 52, 1)
    ]
    assert rows(date_dimension(matches_df.limit(0))) == []
