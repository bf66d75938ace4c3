"""Shared job configuration: ingest scope and data quality expectations for leagues."""

from __future__ import annotations

import re
from dataclasses import dataclass
from datetime import datetime, timezone

DEFAULT_SEASONS = "2023,2024,2025"

# Default as-of timestamp for jobs that compare historical and current data.
DEFAULT_CUT_OFF = datetime(2025, 1, 1, tzinfo=timezone.utc)

# The competition code for friendlies, which follow no league schedule.
FRIENDLIES_COMPETITION = "OPEN"

# A season is identified by its start year.
SEASON_PATTERN = "[1-9][0-9]{3}"


@dataclass(frozen=True)
class Scope:
    """The seasons and competitions to ingest. An empty ``competitions`` selects all of them."""

    seasons: tuple[str, ...]
    competitions: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        if not self.seasons or not all(
            re.fullmatch(SEASON_PATTERN, s) for s in self.seasons
        ):
            raise ValueError(
                f"Seasons must be start years such as 2024, got {self.seasons}"
            )

    @classmethod
    def parse(cls, seasons: str = DEFAULT_SEASONS, competitions: str = "") -> Scope:
        """Parse two comma-separated lists, ignoring blanks and duplicates."""
        return cls(_split(seasons), _split(competitions))


@dataclass(frozen=True)
class LeagueRules:
    """Thresholds that the quality gates apply to every competition."""

    teams: int = 20
    matches_per_team: int = 38
    matches_per_season: int = 380
    max_market_value: int = 5_000_000_000


def _split(text: str) -> tuple[str, ...]:
    return tuple(sorted({item.strip() for item in text.split(",")} - {""}))
