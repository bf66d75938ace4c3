"""Deduplicate squad valuations to the latest record per team and season."""

from __future__ import annotations

from pyspark.sql import DataFrame

from touchline.functions.names import canonical_name
from touchline.functions.text import season_id
from touchline.operators.merge import upsert
from touchline.silver.records import RecordRules
from touchline.tables import LINEAGE_COLUMNS, RAW_CLUB_VALUES

SQUAD_METRIC_COLUMNS = ("market_value_eur", "squad_size", "avg_player_age")

VALUE_RULES = RecordRules(
    RAW_CLUB_VALUES,
    key=("team", "season_id"),
    keyless="bad_season",
    blank="market_value_eur IS NULL",
    faults={"bad_value": "market_value_eur <= 0", "bad_squad_size": "squad_size <= 0"},
)


def value_records(raw_club_values: DataFrame) -> DataFrame:
    """Return one record per bronze row, with its canonical team name and parsed season."""
    parsed = raw_club_values.withColumns(
        {"team": canonical_name("raw_team_name"), "season_id": season_id("season")}
    )
    return VALUE_RULES.inspect(parsed).selectExpr(
        *LINEAGE_COLUMNS,
        "raw_team_name AS spelling",
        *VALUE_RULES.key,
        "market_value_eur",
        "squad_size",
        "avg_age AS avg_player_age",
        "fault",
        "raw_record",
    )


def get_latest_market_values(records: DataFrame) -> DataFrame:
    """Return the latest squad metrics per team and season, across all team name variants."""
    return VALUE_RULES.accepted(records).selectExpr(
        *VALUE_RULES.key, *SQUAD_METRIC_COLUMNS
    )


def merge_market_values(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert squad metrics by team and season."""
    return upsert(existing, incoming, VALUE_RULES.key, SQUAD_METRIC_COLUMNS)
