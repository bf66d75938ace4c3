import pytest

from tests.helpers import assert_matches_sql
from touchline.analytics import queries


@pytest.mark.parametrize(
    "query",
    [
        queries.standings_by_week,
        queries.standings_restated,
        queries.season_over_season,
        queries.value_for_money,
        queries.home_advantage,
        queries.head_to_head,
        queries.goals_calendar_rollup,
        queries.team_streaks,
        queries.pre_match_form,
        queries.stadium_home_record,
        queries.stadium_move_effect,
        queries.squad_value_at_match,
        queries.player_club_spells,
        queries.transfer_flows,
    ],
)
def test_matches_reference_sql(query, data_dir, result):
    assert_matches_sql(result, data_dir, query.__name__)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "query",
    [
        queries.team_streaks,
        queries.pre_match_form,
        queries.value_for_money,
        queries.standings_by_week,
    ],
)
def test_splitting_large_groups_preserves_results(spark, odd_dir, query):
    assert_matches_sql(query(spark, odd_dir), odd_dir, query.__name__)
