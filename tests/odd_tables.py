"""Small versions of all input tables, with low cardinality so ties and key collisions are common.

All names, documents and pages are synthetic, and many are deliberately malformed. The data is
skewed: one match, one team and one player each account for about a third of their table's rows.
"""

from __future__ import annotations

import json
from datetime import date, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from tests.helpers import utc
from touchline import tables as t
from touchline.store.table import Table

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "decimal(4,1)": pa.decimal128(4, 1),
}

_TEAMS = [
    "Ash & Elm",
    "Brook",
    "Çedar Town",
    'Dale, "The"',
    "Eyot\\Isle",
    "Fen",
    "𝔊len",
    "ﬀord",
]
_EDGE_CASE_NAMES = [
    "",
    "AFC ",
    "AFC FC",
    "Brok",
    "N/A",
    "Fen FC\n",
    "Fen\r\nFC",
    "Long " * 60,
]
_RUN_TIMESTAMPS = [
    "2023-09-04",
    "2024-12-31T23:59:59.999999",
    "2025-01-01",
    "2025-09-07T23:30",
    "2026-03-02",
]


def write_table(folder: Path, table: Table, records: list[dict]) -> None:
    """Write ``records`` to the table's Parquet file, filling missing fields with null."""
    schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in table.types.items()}
    )
    folder.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(records, schema), folder / f"{table.name}.parquet"
    )


def write_edge_case_tables(folder: Path, seed: int = 1) -> str:
    """Write one Parquet file per input table to ``folder``."""
    generator = _RecordGenerator(seed)
    factories = {
        t.RAW_MATCHES: (generator.raw_match, 900),
        t.RAW_CLUB_VALUES: (generator.raw_value, 150),
        t.RAW_STADIUMS: (generator.raw_stadium, 150),
        t.MATCH_RESPONSES: (generator.response, 60),
        t.STADIUM_PAGES: (generator.page, 25),
        t.CLUBS: (generator.club, 16),
        t.PLAYERS: (generator.player, 60),
        t.PLAYER_VALUATIONS: (generator.valuation, 900),
        t.TEAM_ALIASES: (generator.alias, 40),
    }
    for table, (factory, count) in factories.items():
        write_table(folder, table, [factory(row_id) for row_id in range(1, count + 1)])
    fix = {"wrong_name": "BrookFen", "fixed_name": ' Brook, "B"'}
    write_table(folder, t.CLUB_NAME_FIXES, [fix])
    return str(folder)


class _RecordGenerator(Random):
    def mostly(self, default, *edge_cases, odds: float = 0.08):
        return self.choice(edge_cases) if self.random() < odds else default

    def hot_or(self, hot_key, other_key):
        return self.mostly(other_key, hot_key, odds=1 / 3)

    def name(self) -> str:
        team = self.hot_or(_TEAMS[0], self.choice(_TEAMS))
        variants = [
            team,
            f"{team} FC",
            f"A.F.C. {team}",
            team.lower().replace(" &", "  and"),
        ]
        return self.mostly(self.choice(variants), *_EDGE_CASE_NAMES)

    def season(self) -> str:
        default = self.choice(["2023", "2024", "2025"])
        return self.mostly(
            default, " 2024 ", "2024/25", "0999", "2024\n", "1999", "２０２４"
        )

    def lineage(self, row_id: int) -> dict:
        run_ts = self.choice(_RUN_TIMESTAMPS)
        return {"id": row_id, "run_id": f"run-{run_ts}", "ingested_at": utc(run_ts)}

    def document(self):
        def generate_team() -> dict:
            code = self.mostly(self.choice(["AAA", "BBB"]), None, "aaa", "TOOLONG", 7)
            team = {"name": self.mostly(self.name(), None, 12), "tla": code}
            return self.mostly(team, "?", [], odds=0.02)

        def generate_goals():
            return self.mostly(
                self.randrange(3), None, "2", -1, 2.5, "w/o", 2**31, 2**31 - 1
            )

        day = date(2024, 12, 1) + timedelta(
            self.choice([-400, 0, 0, 1, 8, 30, 31, 32, 300])
        )
        time = self.choice(
            ["T00:00:00Z", "T00:00:00Z", "T23:30:00-05:00", "T00:30:00+02:00"]
        )
        match = {
            "id": self.mostly(
                self.hot_or(1, self.randrange(400)), None, "7", "x-7", 2**40, 1.5
            ),
            "utcDate": self.mostly(
                f"{day}{time}", None, "TBD", str(day), "2025-02-30T12:00:00Z"
            ),
            "homeTeam": generate_team(),
            "awayTeam": generate_team(),
            "score": {
                "winner": self.choice(["HOME_TEAM", "AWAY_TEAM", "DRAW", "draw", None]),
                "fullTime": {"home": generate_goals(), "away": generate_goals()},
            },
        }
        return self.mostly(match, {}, [], [match], None, "text", 5, odds=0.04)

    def json_text(self, value, odds: float) -> str:
        text = json.dumps(
            value, ensure_ascii=self.random() < 0.5, indent=self.choice([None, 1])
        )
        return self.mostly(
            text, text[:-1], f"{text} x", f"{text},{text}", "", odds=odds
        )

    def raw_match(self, row_id: int) -> dict:
        return {
            **self.lineage(row_id),
            "competition": self.choice(["GB1", "GB1", "OPEN", "ALL"]),
            "season": self.season(),
            "payload": self.json_text(self.document(), odds=0.03),
        }

    def raw_value(self, row_id: int) -> dict:
        return {
            **self.lineage(row_id),
            "season": self.mostly(self.season(), "2021"),
            "raw_team_name": self.mostly(self.name(), "Broook", "Cedar Town", "Fn"),
            "market_value_eur": self.mostly(
                self.choice([1, 2, 3, 600]) * 10**7, None, 0, -5
            ),
            "squad_size": self.mostly(self.randrange(20, 22), None, 0, odds=0.2),
            "avg_age": self.mostly(Decimal(self.randrange(250, 253)) / 10, None),
        }

    def year(self) -> str:
        year = self.choice(["1900", "1950", "2023", "2024", "2025"])
        return self.mostly(year, f"c. {year}[4]", "12 May 1923", "0", "—", "", odds=0.2)

    def raw_stadium(self, row_id: int) -> dict:
        return {
            **self.lineage(row_id),
            "raw_wiki_club": self.name(),
            "raw_stadium_name": self.mostly(
                f"Park {self.randrange(9)}", None, "", "Park" * 40
            ),
            "raw_capacity": self.mostly(
                f"{row_id},000†", None, "TBC", "000", "9" * 11, odds=0.3
            ),
            "raw_opened": self.mostly(self.year(), None),
            "raw_closed": self.choice([None, "Present", self.year()]),
        }

    def fetch(self) -> dict:
        return {
            "http_status": self.mostly(200, 404, 503),
            "fetched_at": utc(self.choice(_RUN_TIMESTAMPS)),
        }

    def response(self, row_id: int) -> dict:
        matches = [
            self.mostly(self.document(), '{"id": 3}', odds=0.02)
            for _ in range(row_id % 7)
        ]
        malformed_bodies = {}, {"matches": None}, {"matches": {}}, matches
        body = self.mostly({"matches": matches}, *malformed_bodies, odds=0.2)
        return {
            **self.fetch(),
            "response_id": row_id,
            "competition": self.choice(["GB1", "OPEN"]),
            "season": self.season(),
            "body": self.mostly(
                self.json_text(body, odds=0.15), None, "<html>Back soon</html>"
            ),
        }

    def page(self, page_id: int) -> dict:
        def build_row() -> str:
            club = self.choice(
                ["<a href='x'>Brook</a> <br/> Fen", "Ash &amp; Elm&nbsp;", "Fen"]
            )
            cells = [
                self.mostly(f" Park <b> {self.randrange(9)} </b><!-- old -->", ""),
                '<img alt="a > b">',
                self.mostly(club, "", "N/A", "Fen[NB 1]", odds=0.2),
                "Town",
                self.year(),
                self.choice(["&mdash;", self.year()]),
                self.choice(
                    [
                        "60,704<sup>&#91;3&#93;</sup>",
                        "41,000&dagger;†",
                        "41,000†[2]",
                        "",
                    ]
                ),
            ]
            tag = self.choice(["td", "TD", "th"])
            markup = "".join(
                f"<{tag}>{cell}</{tag}>" for cell in self.mostly(cells, cells[:6])
            )
            return f"<tr>{markup}</tr>"

        def build_table(classes: str) -> str:
            return f"<table class='{classes}'>{''.join(build_row() for _ in range(page_id % 6))}</table>"

        wikitables = self.mostly(
            build_table("sortable wikitable") + build_table("wikitable"), "", odds=0.2
        )
        html = f"<!-- {build_table('wikitable')} -->\n{build_table('wikitable-key')}\r\n{wikitables}"
        return {
            **self.fetch(),
            "page_id": page_id,
            "url": f"https://example.org/{page_id}",
            "html": self.mostly(
                f"{html}<!--touchline:fetch {{}}-->\n<!--touchline::", None, ""
            ),
        }

    def club(self, club_id: int) -> dict:
        return {
            "club_id": club_id,
            "club_name": self.mostly(self.name(), None, "", " Fen\r\nFC ", odds=0.25),
            "domestic_competition_id": self.choice(
                ["GB1", "GB1", "GB1", "OPEN", "gb1", "", None]
            ),
        }

    def player(self, player_id: int) -> dict:
        birth_date = (
            f"{self.randrange(1995, 2003)}-03-04{self.choice(['', ' 00:00:00'])}"
        )
        return {
            "player_id": player_id,
            "player_name": self.mostly(f'Player, "No. {player_id}"', None),
            "date_of_birth": self.mostly(
                birth_date, None, "", "1999-02-30", "1999", "1999-3-4", odds=0.2
            ),
            "field_position": self.choice(["Attack", "Defender", None]),
        }

    def valuation(self, _: int) -> dict:
        month, day = self.choice(
            [(6, 30), (7, 1), (7, 31), (8, 1), (11, 30), (12, 1), (12, 31)]
        )
        return {
            "player_id": self.hot_or(1, self.randrange(65)),
            "valuation_date": self.mostly(
                date(self.randrange(2023, 2027), month, day), None
            ),
            "market_value_in_eur": self.choice([None, 0, 1000, 1000, 2000, 5000]),
            "current_club_id": self.mostly(self.hot_or(1, self.randrange(18)), None),
        }

    def alias(self, row_id: int) -> dict:
        names = [
            f"Former {row_id}",
            self.mostly(f"FORMER {row_id + 1} FC", self.name(), odds=0.25),
        ]
        self.shuffle(names)
        return {
            "alias_name": self.mostly(names[0], None, names[1]),
            "target_name": names[1],
        }
