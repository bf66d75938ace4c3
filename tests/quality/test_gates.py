"""Test each quality check against an otherwise valid layer with a defect that fails only that check."""

from datetime import date

import pytest

from tests.helpers import FakeTableReader, assert_matches_sql, create_df, rows
from touchline import tables as t
from touchline.config import LeagueRules
from touchline.quality import gates, queries

RULES = LeagueRules(
    teams=2, matches_per_team=2, matches_per_season=2, max_market_value=100
)
MATCH_DATE = date(2023, 9, 1)

BRONZE = {
    t.RAW_MATCHES: [{"payload": "null"}],
    t.RAW_CLUB_VALUES: [{"raw_team_name": "A"}],
    t.RAW_STADIUMS: [{"raw_wiki_club": "A"}],
}

_SCORE_FIELDS = {"competition": "GB1", "home_goals": 1, "away_goals": 0, "result": "H"}
SILVER = {
    t.SEASONS: [{"season_id": "2023"}, {"season_id": "2024"}],
    t.TEAMS: [("a", "A", 1), ("b", "B", 2)],
    t.TEAM_NAME_XREF: [
        {"source_name": "A", "source_system": "api", "canonical_name": "a"}
    ],
    t.TEAM_MARKET_VALUES: [
        {"season_id": s, "market_value_eur": 100} for s in ("2023", "2024")
    ],
    t.STADIUM_HISTORY: [{"team_id": 1, "closed_date": 2000}, {"team_id": 1}],
    t.MATCHES: [
        {
            "match_id": n,
            "season_id": season,
            "home_team_id": 1,
            "away_team_id": 2,
            **_SCORE_FIELDS,
        }
        for n, season in enumerate(["2023", "2023", "2024"])
    ],
}

_MATCH_KEYS = {
    "season_key": 1,
    "date_key": MATCH_DATE,
    "home_team_key": 1,
    "away_team_key": 2,
}
_STANDINGS_FIELDS = {
    "competition": "GB1",
    "season_key": 1,
    "season_id": "2023",
    "matches_played": 2,
}
GOLD = {
    t.DIM_TEAM: [(1, 10, "A", "a"), (2, 20, "B", "b")],
    t.DIM_SEASON: [
        (1, "2023", 2023, 2024, "2023/24"),
        (2, "2024", 2024, 2025, "2024/25"),
    ],
    t.DIM_DATE: [{"date_key": MATCH_DATE}],
    t.DIM_STADIUM: [
        {"team_name": "A", "is_current": is_current} for is_current in (False, True)
    ],
    t.FCT_MATCH: [{"match_id": n, **_MATCH_KEYS} for n in (0, 1)],
    t.FCT_TEAM_SEASON: [
        {"team_key": n, "league_position": n, **_STANDINGS_FIELDS} for n in (2, 1)
    ],
}


def override_first_row(table, **overrides):
    """Return ``{table: rows}`` from the valid test data, with overrides applied to the first row."""
    first_row, *other_rows = (BRONZE | SILVER | GOLD)[table]
    record = (
        first_row
        if isinstance(first_row, dict)
        else dict(zip(table.columns, first_row))
    )
    return {table: [record | overrides, *other_rows]}


def make_empty_tables(*tables):
    return {table: [] for table in tables}


FAILURE_CASES = {
    ("bronze", "matches_empty", "", 0): make_empty_tables(t.RAW_MATCHES),
    ("bronze", "values_empty", "", 0): make_empty_tables(t.RAW_CLUB_VALUES),
    ("bronze", "stadiums_empty", "", 0): make_empty_tables(t.RAW_STADIUMS),
    ("bronze", "null_payloads", "", 1): override_first_row(t.RAW_MATCHES, payload=None),
    ("bronze", "null_team_names", "", 1): override_first_row(
        t.RAW_CLUB_VALUES, raw_team_name=None
    ),
    ("bronze", "na_clubs", "", 1): override_first_row(
        t.RAW_STADIUMS, raw_wiki_club="(N/a)"
    ),
    ("silver", "teams_empty", "", 0): make_empty_tables(*t.SILVER_TABLES),
    ("silver", "repeated_match", "1", 2): override_first_row(t.MATCHES, match_id=1),
    ("silver", "unknown_team", "0", 0): override_first_row(t.MATCHES, away_team_id=9),
    ("silver", "same_team", "0", 0): override_first_row(t.MATCHES, away_team_id=1),
    ("silver", "match_count", "GB1|2023", 1): override_first_row(
        t.MATCHES, season_id="2024"
    ),
    ("silver", "match_count", "2024", 0): {t.MATCHES: SILVER[t.MATCHES][:2]},
    ("silver", "active_stadiums", "A", 2): override_first_row(
        t.STADIUM_HISTORY, closed_date=None
    ),
    ("silver", "value_range", "", 1): override_first_row(
        t.TEAM_MARKET_VALUES, market_value_eur=101
    ),
    ("silver", "missing_valuations", "2023", 0): override_first_row(
        t.TEAM_MARKET_VALUES, season_id="2024"
    ),
    ("silver", "unlinked_spelling", "api|A", 0): override_first_row(
        t.TEAM_NAME_XREF, canonical_name="z"
    ),
    ("silver", "negative_goals", "", 1): override_first_row(t.MATCHES, away_goals=-1),
    ("silver", "wrong_result", "", 1): override_first_row(t.MATCHES, result="D"),
    ("gold", "dim_team_empty", "", 0): make_empty_tables(t.DIM_TEAM, t.FCT_MATCH),
    ("gold", "dim_season_empty", "", 0): make_empty_tables(t.DIM_SEASON, t.FCT_MATCH),
    ("gold", "dim_date_empty", "", 0): make_empty_tables(t.DIM_DATE, t.FCT_MATCH),
    ("gold", "repeated_team", "20", 2): override_first_row(t.DIM_TEAM, team_id=20),
    ("gold", "repeated_season", "2024", 2): override_first_row(
        t.DIM_SEASON, season_id="2024"
    ),
    ("gold", "repeated_match", "1", 2): override_first_row(t.FCT_MATCH, match_id=1),
    ("gold", "team_count", "GB1|2023/24", 1): {
        t.FCT_TEAM_SEASON: GOLD[t.FCT_TEAM_SEASON][1:]
    },
    ("gold", "matches_played", "GB1|2023/24|B", 3): override_first_row(
        t.FCT_TEAM_SEASON, matches_played=3
    ),
    ("gold", "positions", "GB1|2023/24", 3): override_first_row(
        t.FCT_TEAM_SEASON, league_position=3
    ),
    ("gold", "unknown_home_team_key", "0", 0): override_first_row(
        t.FCT_MATCH, home_team_key=9
    ),
    ("gold", "unknown_away_team_key", "0", 0): override_first_row(
        t.FCT_MATCH, away_team_key=None
    ),
    ("gold", "unknown_season_key", "0", 0): override_first_row(
        t.FCT_MATCH, season_key=9
    ),
    ("gold", "unknown_date_key", "0", 0): override_first_row(
        t.FCT_MATCH, date_key=date(2000, 1, 1)
    ),
    ("gold", "current_stadiums", "A", 2): override_first_row(
        t.DIM_STADIUM, is_current=True
    ),
}


def get_layer_issues(spark, layer, overrides):
    if layer == "bronze":
        return gates.find_bronze_issues(FakeTableReader(spark, BRONZE | overrides))
    if layer == "silver":
        return gates.silver_issues(FakeTableReader(spark, SILVER | overrides), RULES)
    return gates.gold_issues(FakeTableReader(spark, GOLD | overrides), RULES)


@pytest.mark.parametrize("layer", ["bronze", "silver", "gold"])
def test_valid_layer_passes_gate(spark, layer):
    gates.enforce(layer, get_layer_issues(spark, layer, {}))


@pytest.mark.parametrize("flaw", FAILURE_CASES, ids=lambda flaw: "-".join(flaw[:3]))
def test_each_defect_fails_only_the_expected_check(spark, flaw):
    layer, *expected = flaw
    ((*actual, message),) = rows(get_layer_issues(spark, layer, FAILURE_CASES[flaw]))
    assert actual == expected
    assert all(part in message for part in expected[1].split("|"))


def test_gate_failure_reports_layer_issue_count_and_five_examples(spark):
    issues = [("check", str(n), 0, f"issue {n}") for n in range(7)]
    schema = "check_name string, subject string, found bigint, error_msg string"
    with pytest.raises(
        gates.GateFailure, match="The gold gate found 7 issue"
    ) as exc_info:
        gates.enforce("gold", create_df(spark, schema, issues))
    assert exc_info.value.examples == [f"issue {n}" for n in range(5)]


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.bronze_gate, "bronze_gate"),
        (queries.silver_gate, "silver_issues"),
        (queries.gold_gate, "gold_issues"),
    ],
)
def test_query_matches_reference_sql(query, statement, data_dir, result):
    assert_matches_sql(result.drop("error_msg"), data_dir, statement)
