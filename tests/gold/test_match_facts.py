from tests.helpers import FakeTableReader, rows, settings, get_shuffled_columns, utc
from touchline import tables as t
from touchline.gold.facts import match_facts
from touchline.operators import bundles


def test_surrogate_key_assignment_shuffles_matches_once(spark, monkeypatch):
    monkeypatch.setattr(bundles, "_WHOLE_GROUP_ROWS", 8)
    monkeypatch.setattr(bundles, "_PIECE_ROWS", 4)
    matches = [
        {
            "match_id": n,
            "competition": "OPEN" if n % 5 else "GB1",
            "season_id": "2024",
            "match_date": utc(f"2024-09-{30 - n:02d}"),
            "home_team": f"t{n % 7}",
            "away_team": f"t{(n + 1) % 7}",
        }
        for n in range(30)
    ]
    tables = {
        t.MATCHES: matches,
        t.DIM_TEAM: [{"team_key": n, "canonical_name": f"t{n}"} for n in range(7)],
        t.DIM_SEASON: [{"season_key": 1, "season_id": "2024"}],
        t.DIM_STADIUM: [(9, "t0", "Park", 100, 1900, None, True)],
    }
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        facts_df = match_facts(*map(FakeTableReader(spark, tables).read, tables))
        assert (
            sum("match_slug" in columns for columns in get_shuffled_columns(facts_df))
            == 1
        )

    keys_df = facts_df.select(
        "match_id", "match_key", "home_team_key", "away_team_key", "stadium_key"
    )
    assert rows(keys_df) == [
        (n, 30 - n, n % 7, (n + 1) % 7, None if n % 7 else 9) for n in range(30)
    ]
