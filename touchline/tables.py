"""Schemas and constraints for all tables, from the source data to the star schema.

Silver and gold tables denormalize the canonical team name alongside the team ID or key. This adds
little storage in Parquet and saves most reports two joins on their most skewed column.

The storage layout supports pruning without indexes: bronze has one part per run, matches and facts
are partitioned by season, and gold files are clustered by key range (date range for fct_match).
"""

from __future__ import annotations

from touchline.store.table import Table

# --- Inputs: three source systems and two manually maintained lookup tables ----------------------

MATCH_RESPONSES = Table(
    "match_responses",
    {
        "response_id": "bigint not null",
        "competition": "string not null",
        "season": "string not null",
        "http_status": "int not null",
        "fetched_at": "timestamp not null",
        "body": "string",
    },
    unique=(("response_id",),),
)

STADIUM_PAGES = Table(
    "stadium_pages",
    {
        "page_id": "bigint not null",
        "url": "string not null",
        "http_status": "int not null",
        "fetched_at": "timestamp not null",
        "html": "string",
    },
    unique=(("page_id",),),
)

CLUBS = Table(
    "clubs",
    {
        "club_id": "bigint not null",
        "club_name": "string",
        "domestic_competition_id": "string",
    },
    unique=(("club_id",),),
)

PLAYERS = Table(
    "players",
    {
        "player_id": "bigint not null",
        "player_name": "string",
        "date_of_birth": "string",
        "field_position": "string",
    },
    unique=(("player_id",),),
)

PLAYER_VALUATIONS = Table(
    "player_valuations",
    {
        "player_id": "bigint not null",
        "valuation_date": "date",
        "market_value_in_eur": "bigint",
        "current_club_id": "bigint",
    },
)

CLUB_NAME_FIXES = Table(
    "club_name_fixes",
    {"wrong_name": "string not null", "fixed_name": "string not null"},
    unique=(("wrong_name",),),
)

TEAM_ALIASES = Table("team_aliases", {"alias_name": "string", "target_name": "string"})

VALUATION_FILES = (PLAYER_VALUATIONS, PLAYERS, CLUBS)
DELIVERY_TABLES = (MATCH_RESPONSES, STADIUM_PAGES, CLUB_NAME_FIXES, *VALUATION_FILES)

# --- Bronze: raw source records, append-only -----------------------------------------------------

LINEAGE_COLUMNS = {
    "id": "bigint not null",
    "run_id": "string not null",
    "ingested_at": "timestamp not null",
}

RAW_MATCHES = Table(
    "raw_matches",
    {
        **LINEAGE_COLUMNS,
        "competition": "string not null",
        "season": "string not null",
        "payload": "string not null",
        "response_id": "bigint",
        "match_no": "int",
    },
    unique=(("id",),),
)

RAW_CLUB_VALUES = Table(
    "raw_club_values",
    {
        **LINEAGE_COLUMNS,
        "season": "string not null",
        "raw_team_name": "string not null",
        "market_value_eur": "bigint",
        "squad_size": "int",
        "avg_age": "decimal(4,1)",
    },
    unique=(("id",),),
)

RAW_STADIUMS = Table(
    "raw_stadiums",
    {
        **LINEAGE_COLUMNS,
        "raw_wiki_club": "string not null",
        "raw_stadium_name": "string",
        "raw_capacity": "string",
        "raw_opened": "string",
        "raw_closed": "string",
        "page_id": "bigint",
        "row_no": "int",
    },
    unique=(("id",),),
)

BRONZE_TABLES = (RAW_MATCHES, RAW_CLUB_VALUES, RAW_STADIUMS)

# --- Silver: cleaned and deduplicated entities ---------------------------------------------------

SEASONS = Table(
    "seasons",
    {
        "season_id": "string not null",
        "start_year": "int not null",
        "end_year": "int not null",
    },
    unique=(("season_id",),),
)

TEAMS = Table(
    "teams",
    {
        "canonical_name": "string not null",
        "display_name": "string not null",
        "team_id": "bigint not null",
    },
    unique=(("team_id",), ("canonical_name",)),
)

TEAM_NAME_XREF = Table(
    "team_name_xref",
    {
        "xref_id": "bigint not null",
        "source_name": "string not null",
        "source_system": "string not null",
        "canonical_name": "string not null",
        "created_at": "timestamp not null",
    },
    unique=(("xref_id",), ("source_name", "source_system")),
)

TEAM_MARKET_VALUES = Table(
    "team_market_values",
    {
        "valuation_id": "bigint not null",
        "team_id": "bigint not null",
        "team": "string not null",
        "season_id": "string not null",
        "market_value_eur": "bigint not null",
        "squad_size": "int",
        "avg_player_age": "decimal(4,1)",
    },
    unique=(("valuation_id",), ("team_id", "season_id")),
    checks=("market_value_eur > 0", "squad_size > 0"),
    foreign_keys={"team_id": (TEAMS, "team_id"), "season_id": (SEASONS, "season_id")},
)

STADIUM_HISTORY = Table(
    "stadium_history",
    {
        "stadium_history_id": "bigint not null",
        "team_id": "bigint not null",
        "team": "string not null",
        "stadium_name": "string not null",
        "capacity": "int",
        "opened_date": "int",
        "closed_date": "int",
        "auto_closed": "boolean not null",
    },
    unique=(("stadium_history_id",), ("team_id", "stadium_name")),
    checks=("capacity > 0",),
    foreign_keys={"team_id": (TEAMS, "team_id")},
)

MATCHES = Table(
    "matches",
    {
        "match_id": "bigint not null",
        "competition": "string not null",
        "season_id": "string not null",
        "match_date": "timestamp not null",
        "home_team_id": "bigint not null",
        "away_team_id": "bigint not null",
        "home_team": "string not null",
        "away_team": "string not null",
        "home_goals": "int not null",
        "away_goals": "int not null",
        "result": "string not null",
        "match_slug": "string",
    },
    unique=(("match_id",),),
    checks=(
        "home_goals >= 0",
        "away_goals >= 0",
        "result IN ('H', 'D', 'A')",
        "home_team_id != away_team_id",
    ),
    foreign_keys={
        "season_id": (SEASONS, "season_id"),
        "home_team_id": (TEAMS, "team_id"),
        "away_team_id": (TEAMS, "team_id"),
    },
    partition_by=("season_id",),
)

SILVER_TABLES = (
    SEASONS,
    TEAMS,
    TEAM_NAME_XREF,
    TEAM_MARKET_VALUES,
    STADIUM_HISTORY,
    MATCHES,
)

# --- Gold: the star schema -----------------------------------------------------------------------

DIM_TEAM = Table(
    "dim_team",
    {
        "team_key": "bigint not null",
        "team_id": "bigint not null",
        "display_name": "string not null",
        "canonical_name": "string not null",
    },
    unique=(("team_key",), ("team_id",)),
)

DIM_SEASON = Table(
    "dim_season",
    {
        "season_key": "bigint not null",
        **SEASONS.columns,
        "season_label": "string not null",
    },
    unique=(("season_key",), ("season_id",)),
)

DIM_DATE = Table(
    "dim_date",
    {
        "date_key": "date not null",
        "year": "int not null",
        "month": "int not null",
        "day": "int not null",
        "month_name": "string not null",
        "day_name": "string not null",
        "day_of_week": "int not null",
        "is_weekend": "boolean not null",
        "week_number": "int not null",
        "quarter": "int not null",
    },
    unique=(("date_key",),),
)

DIM_STADIUM = Table(
    "dim_stadium",
    {
        "stadium_key": "bigint not null",
        "team_name": "string not null",
        "stadium_name": "string not null",
        "capacity": "int",
        "opened_date": "int",
        "closed_date": "int",
        "is_current": "boolean not null",
    },
    unique=(("stadium_key",),),
)

FCT_MATCH = Table(
    "fct_match",
    {
        "match_key": "bigint not null",
        "match_id": "bigint not null",
        "competition": "string not null",
        "season_key": "bigint not null",
        "season_id": "string not null",
        "date_key": "date not null",
        "home_team_key": "bigint not null",
        "away_team_key": "bigint not null",
        "home_team": "string not null",
        "away_team": "string not null",
        "stadium_key": "bigint",
        "stadium_name": "string",
        "home_goals": "int not null",
        "away_goals": "int not null",
        "total_goals": "bigint not null",
        "result": "string not null",
        "match_slug": "string",
        "home_points": "int not null",
        "away_points": "int not null",
    },
    unique=(("match_key",), ("match_id",)),
    checks=("result IN ('H', 'D', 'A')", "home_team_key != away_team_key"),
    foreign_keys={
        "season_key": (DIM_SEASON, "season_key"),
        "date_key": (DIM_DATE, "date_key"),
        "home_team_key": (DIM_TEAM, "team_key"),
        "away_team_key": (DIM_TEAM, "team_key"),
        "stadium_key": (DIM_STADIUM, "stadium_key"),
    },
    partition_by=("season_id",),
)

LEAGUE_TABLE_COLUMNS = {
    "competition": "string not null",
    "season_id": "string not null",
    "team": "string not null",
    "matches_played": "bigint not null",
    "wins": "bigint not null",
    "draws": "bigint not null",
    "losses": "bigint not null",
    "goals_for": "bigint not null",
    "goals_against": "bigint not null",
    "goal_difference": "bigint not null",
    "total_points": "bigint not null",
    "league_position": "int not null",
}

FCT_TEAM_SEASON = Table(
    "fct_team_season",
    {
        "team_season_key": "bigint not null",
        "team_key": "bigint not null",
        "season_key": "bigint not null",
        **LEAGUE_TABLE_COLUMNS,
        "market_value_eur": "bigint",
        "squad_size": "int",
        "avg_player_age": "decimal(4,1)",
    },
    unique=(("team_season_key",), ("competition", "team_key", "season_key")),
    foreign_keys={
        "team_key": (DIM_TEAM, "team_key"),
        "season_key": (DIM_SEASON, "season_key"),
    },
    partition_by=("season_id",),
)

GOLD_TABLES = (DIM_TEAM, DIM_SEASON, DIM_DATE, DIM_STADIUM, FCT_MATCH, FCT_TEAM_SEASON)

# --- Audit and staging tables, published alongside the tables they describe ----------------------

FETCH_FAILURES = Table(
    "fetch_failures",
    {
        "run_id": "string",
        "source_table": "string",
        "source_id": "bigint",
        "http_status": "int",
        "reason": "string",
    },
)

# All bronze match payloads parsed into typed columns, so later loads don't need to reparse them.
MATCH_DOCUMENTS = Table(
    "match_documents",
    {
        "id": "bigint",
        "run_id": "string",
        "ingested_at": "timestamp",
        "competition": "string",
        "season_id": "string",
        "match_id": "bigint",
        "match_date": "timestamp",
        "home_name": "string",
        "home_tla": "string",
        "home_team": "string",
        "away_name": "string",
        "away_tla": "string",
        "away_team": "string",
        "home_goals": "int",
        "away_goals": "int",
        "reported_winner": "string",
        "fault": "string",
        "raw_record": "string",
    },
)

QUARANTINE = Table(
    "quarantine",
    {
        "source_table": "string",
        "id": "bigint",
        "run_id": "string",
        "reason": "string",
        "raw_record": "string",
    },
)

# Row-level changes between a run's gold snapshot and the previous one, with values stored as JSON.
GOLD_CHANGES = Table(
    "gold_changes",
    {
        "run_id": "string",
        "table_name": "string",
        "key_1": "string",
        "key_2": "string",
        "key_3": "string",
        "change": "string",
        "changed_columns": "array<string>",
        "old_values": "string",
        "new_values": "string",
    },
)

GATE_ISSUES = Table(
    "gate_issues",
    {
        "run_id": "string",
        "attempt": "int",
        "layer": "string",
        "check_name": "string",
        "subject": "string",
        "found": "bigint",
        "error_msg": "string",
    },
)
