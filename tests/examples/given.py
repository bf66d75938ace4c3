"""Synthetic input tables, small enough to compute the expected results by hand."""

from __future__ import annotations

import json
from datetime import date

from tests.helpers import document, raw_match, utc
from touchline import tables as t

day = date.fromisoformat


def make_match(
    match_id: int,
    teams: str,
    goals: tuple = (1, 0),
    kick_off: str = "2024-09-07T15:00:00",
    season: str = "2024",
    competition: str = "GB1",
    ingested: str | None = None,
    row_id: int | None = None,
    home_code: str | None = "HOM",
    winner: str | None = None,
) -> dict:
    """Build a bronze row for ``teams`` ('home-away'). ``ingested`` defaults to the match date."""
    payload = json.loads(document(match_id, *teams.split("-"), goals, f"{kick_off}Z"))
    payload["homeTeam"]["tla"], payload["score"]["winner"] = home_code, winner
    row = raw_match(
        row_id or match_id, json.dumps(payload), ingested or kick_off[:10], season
    )
    return row | {"competition": competition}


def _make_raw_rows(columns: str, records: tuple[tuple, ...]) -> list[dict]:
    lineage = {"run_id": "run", "ingested_at": utc("2024-01-01")}
    return [
        {"id": n, **lineage, **dict(zip(columns.split(), r))}
        for n, r in enumerate(records)
    ]


def values(*records: tuple) -> list[dict]:
    return _make_raw_rows("raw_team_name season market_value_eur ingested_at", records)


def make_raw_stadiums(*records: tuple) -> list[dict]:
    return _make_raw_rows(
        "raw_wiki_club raw_stadium_name raw_capacity raw_opened raw_closed", records
    )


# Matches 2 and 3 straddle a week boundary; matches 4 and 5 have the same kick-off timestamp.
MATCHES = [
    make_match(1, "A-B", (2, 0), "2023-09-02T15:00:00", "2023"),
    make_match(2, "B-C", (1, 1), "2023-09-03T23:59:59", "2023"),
    make_match(3, "C-A", (0, 1), "2023-09-04T00:00:00", "2023"),
    make_match(4, "A-B", (0, 1)),
    make_match(5, "A-D", (1, 1)),
    make_match(6, "D-B", (2, 0), "2025-01-01T00:00:00"),
]


def league(*extra_matches: dict) -> dict:
    return {
        t.RAW_MATCHES: [*MATCHES, *extra_matches],
        t.RAW_CLUB_VALUES: values(
            ("A", "2023", 100),
            ("B", "2023", 100),
            ("C", "2023", 200),
            ("A", "2024", 300),
            ("B", "2024", None),
            ("Y", "2024", 50),
        ),
        t.RAW_STADIUMS: make_raw_stadiums(
            ("A", "Old", "1000", "1900", "2024"),
            ("A", "New", "5000", "2024"),
            ("B", "Park"),
            ("B", "Annex", "10", "1990", "2024"),
            ("D", "Planned", "7", "2030"),
        ),
    }


def make_market_tables(*extra_valuations: tuple) -> dict:
    valuations = [
        (1, "2023-08-01", 100, 1),
        (1, "2024-06-30", 150, 1),
        (1, "2024-07-15", 999, 2),
        (1, "2024-08-01", 200, 2),
        (1, "2025-01-10", 300, 3),
        (2, "2023-09-01", None, 1),
        (2, "2024-09-01", 50, 1),
        (2, "2024-09-01", 50, 1),
        (2, "2024-09-01", 40, 2),
        (3, "2024-10-01", 150, 1),
        (3, None, 7, 1),
        (3, "2024-11-01", 0, 9),
        *extra_valuations,
    ]
    records = {
        t.CLUBS: [(1, "A FC", "GB1"), (2, "B", "GB1"), (3, "X", "ES1")],
        t.PLAYERS: [(1, "P1", "2000-05-05"), (2, "P2", "2000-02-30")],
        t.PLAYER_VALUATIONS: [(p, d and day(d), *rest) for p, d, *rest in valuations],
    }
    return {
        table: [dict(zip(table.columns, r)) for r in rows]
        for table, rows in records.items()
    }
