"""Test match reports against hand-computed expected rows."""

from math import log

import pytest

from tests.examples.given import MATCHES, day, league, make_match, values
from touchline import tables as t
from touchline.analytics import queries
from touchline.models.queries import points_from_value_model

FOREIGN_MATCH = make_match(7, "X-Y", competition="ES1")
TEAM_SEASON_SCHEMA = "competition string, season_id string, team string"

EXAMPLES = {
    queries.standings_by_week: (
        league(make_match(7, "X-Y", (0, 0), competition="ES1")),
        """competition string, season_id string, week_start date, team string,
           matches_played bigint, goal_difference bigint, total_points bigint,
           league_position int""",
        [
            ("ES1", "2024", day("2024-09-02"), "x", 1, 0, 1, 1),
            ("ES1", "2024", day("2024-09-02"), "y", 1, 0, 1, 1),
            ("GB1", "2023", day("2023-08-28"), "a", 1, 2, 3, 1),
            ("GB1", "2023", day("2023-08-28"), "c", 1, 0, 1, 2),
            ("GB1", "2023", day("2023-08-28"), "b", 2, -2, 1, 3),
            ("GB1", "2023", day("2023-09-04"), "a", 2, 3, 6, 1),
            ("GB1", "2023", day("2023-09-04"), "c", 2, -1, 1, 2),
            ("GB1", "2023", day("2023-09-04"), "b", 2, -2, 1, 3),
            ("GB1", "2024", day("2024-09-02"), "b", 1, 1, 3, 1),
            ("GB1", "2024", day("2024-09-02"), "d", 1, 0, 1, 2),
            ("GB1", "2024", day("2024-09-02"), "a", 2, -1, 1, 3),
            ("GB1", "2024", day("2024-12-30"), "d", 2, 2, 4, 1),
            ("GB1", "2024", day("2024-12-30"), "b", 2, -1, 3, 2),
            ("GB1", "2024", day("2024-12-30"), "a", 2, -1, 1, 3),
        ],
    ),
    queries.standings_restated: (
        {
            t.RAW_MATCHES: [
                make_match(1, "A-B"),
                make_match(1, "A-B", (1, 1), ingested="2025-01-01", row_id=9),
                make_match(2, "C-D", (2, 0)),
                make_match(
                    3, "E-F", (0, 0), "2024-12-31T23:59:59", ingested="2025-01-02"
                ),
                make_match(4, "A-C", kick_off="2025-01-01T00:00:00"),
            ]
        },
        f"""{TEAM_SEASON_SCHEMA}, known_played bigint, known_points bigint, known_position int,
            restated_played bigint, restated_points bigint, restated_position int""",
        [
            ("GB1", "2024", "a", 1, 3, 2, 1, 1, 2),
            ("GB1", "2024", "b", 1, 0, 3, 1, 1, 2),
            ("GB1", "2024", "d", 1, 0, 4, 1, 0, 3),
            ("GB1", "2024", "e", None, None, None, 1, 1, 2),
            ("GB1", "2024", "f", None, None, None, 1, 1, 2),
        ],
    ),
    queries.season_over_season: (
        league(FOREIGN_MATCH),
        f"""{TEAM_SEASON_SCHEMA}, status string, points_change bigint, position_change int,
            value_change bigint""",
        [
            ("GB1", "2024", "a", "stayed", -5, 2, 200),
            ("GB1", "2024", "b", "stayed", 2, -1, None),
            ("GB1", "2024", "c", "left", None, None, None),
            ("GB1", "2024", "d", "joined", None, None, None),
        ],
    ),
    queries.value_for_money: (
        league(FOREIGN_MATCH),
        f"""{TEAM_SEASON_SCHEMA}, market_value_eur bigint, league_position int, value_rank int,
            places_gained int, value_share double, eur_per_point double""",
        [
            ("ES1", "2024", "y", 50, 2, 1, -1, 1.0, None),
            ("GB1", "2023", "a", 100, 1, 2, 1, 0.25, 100 / 6),
            ("GB1", "2023", "b", 100, 3, 2, -1, 0.25, 100.0),
            ("GB1", "2023", "c", 200, 2, 1, -1, 0.5, 200.0),
            ("GB1", "2024", "a", 300, 3, 1, -2, 1.0, 300.0),
        ],
    ),
    queries.home_advantage: (
        league(FOREIGN_MATCH),
        f"""{TEAM_SEASON_SCHEMA}, home_played bigint, home_points bigint, away_played bigint,
            away_points bigint, advantage double, league_advantage double""",
        [
            ("ES1", "2024", "x", 1, 3, 0, 0, None, 3.0),
            ("ES1", "2024", "y", 0, 0, 1, 0, None, 3.0),
            ("GB1", "2023", "a", 1, 3, 1, 3, 0.0, 0.0),
            ("GB1", "2023", "b", 1, 1, 1, 0, 1.0, 0.0),
            ("GB1", "2023", "c", 1, 0, 1, 1, -1.0, 0.0),
            ("GB1", "2024", "a", 2, 1, 0, 0, None, 0.0),
            ("GB1", "2024", "b", 0, 0, 2, 3, None, 0.0),
            ("GB1", "2024", "d", 1, 3, 1, 1, 2.0, 0.0),
        ],
    ),
    queries.head_to_head: (
        league(make_match(9, "B-A", (3, 3), competition="OPEN")),
        """team_a string, team_b string, meetings bigint, a_wins bigint, draws bigint,
           b_wins bigint, a_goals bigint, b_goals bigint, last_match_id bigint""",
        [
            ("a", "b", 3, 1, 1, 1, 5, 4, 9),
            ("a", "c", 1, 1, 0, 0, 1, 0, 3),
            ("a", "d", 1, 0, 1, 0, 1, 1, 5),
            ("b", "c", 1, 0, 1, 0, 1, 1, 2),
            ("b", "d", 1, 0, 0, 1, 0, 2, 6),
        ],
    ),
    queries.goals_calendar_rollup: (
        {t.RAW_MATCHES: MATCHES[:3]},
        """depth int, competition string, season_label string, month_name string, day_name string,
           matches bigint, home_wins bigint, draws bigint, away_wins bigint, goals bigint,
           goals_per_match double""",
        [
            (0, "ALL", "ALL", "ALL", "ALL", 3, 1, 1, 1, 5, 5 / 3),
            (1, "GB1", "ALL", "ALL", "ALL", 3, 1, 1, 1, 5, 5 / 3),
            (2, "GB1", "2023/24", "ALL", "ALL", 3, 1, 1, 1, 5, 5 / 3),
            (3, "GB1", "2023/24", "September", "ALL", 3, 1, 1, 1, 5, 5 / 3),
            (4, "GB1", "2023/24", "September", "Saturday", 1, 1, 0, 0, 2, 2.0),
            (4, "GB1", "2023/24", "September", "Sunday", 1, 0, 1, 0, 2, 2.0),
            (4, "GB1", "2023/24", "September", "Monday", 1, 0, 0, 1, 1, 1.0),
        ],
    ),
    queries.team_streaks: (
        league(
            *(
                make_match(11 + n, "X-Y", (g, 1))
                for n, g in enumerate([2, 0, 0, 1, 2, 2, 2])
            )
        ),
        """competition string, team string, longest_winning bigint, longest_unbeaten bigint,
           longest_losing bigint, current_run bigint, last_five string""",
        [
            ("GB1", "a", 2, 2, 1, 1, "WWLD"),
            ("GB1", "b", 1, 2, 1, 1, "LDWL"),
            ("GB1", "c", 0, 1, 1, 1, "DL"),
            ("GB1", "d", 1, 2, 0, 1, "DW"),
            ("GB1", "x", 3, 4, 2, 3, "LDWWW"),
            ("GB1", "y", 2, 3, 3, 3, "WDLLL"),
        ],
    ),
    queries.pre_match_form: (
        league(),
        """match_id bigint, home_matches int, home_points int, home_goal_difference bigint,
           away_matches int, away_points int, away_goal_difference bigint,
           home_previous_value bigint, away_previous_value bigint, result string""",
        [
            (1, 0, 0, 0, 0, 0, 0, None, None, "H"),
            (2, 1, 0, -2, 0, 0, 0, None, None, "D"),
            (3, 1, 1, 0, 1, 3, 2, None, None, "A"),
            (4, 2, 6, 3, 2, 1, -2, 100, 100, "A"),
            (5, 2, 6, 3, 0, 0, 0, 100, None, "D"),
            (6, 1, 1, 0, 3, 4, -1, None, 100, "H"),
        ],
    ),
    queries.stadium_home_record: (
        league(),
        """team_name string, stadium_name string, capacity int, is_current boolean, matches bigint,
           home_wins bigint, goals bigint, first_date date, last_date date""",
        [
            ("A", "Old", 1000, False, 1, 1, 2, day("2023-09-02"), day("2023-09-02")),
            ("A", "New", 5000, True, 2, 0, 3, day("2024-09-07"), day("2024-09-07")),
            ("B", "Annex", 10, False, 1, 0, 2, day("2023-09-03"), day("2023-09-03")),
            ("B", "Park", None, True, 0, 0, 0, None, None),
            ("D", "Planned", 7, True, 0, 0, 0, None, None),
        ],
    ),
    queries.stadium_move_effect: (
        league(make_match(7, "B-C"), make_match(8, "C-B")),
        """competition string, team string, season_id string, old_stadium string,
           new_stadium string, capacity_change int, points_before double, points_after double""",
        [
            ("GB1", "a", "2024", "Old", "New", 4000, 3.0, 0.5),
            ("GB1", "b", "2024", "Annex", "Park", None, 1.0, 3.0),
        ],
    ),
    points_from_value_model: (
        {
            t.RAW_MATCHES: [
                *(make_match(n, "A-B") for n in range(10, 20)),
                *(make_match(n, "C-D", (0, 0)) for n in range(20, 30)),
                *(make_match(n, "E-F") for n in range(30, 39)),
            ],
            t.RAW_CLUB_VALUES: values(
                ("A", "2024", 10_000),
                ("B", "2024", 1),
                ("C", "2024", 100),
                ("E", "2024", 5),
            ),
        },
        "competition string, team_seasons bigint, slope double, intercept double, r_squared double",
        [("GB1", 3, 1.5 / log(100), -1 / 6, 27 / 28)],
    ),
}


@pytest.mark.parametrize("query", EXAMPLES)
def test_returns_expected_rows(query, check_example):
    check_example(query)
