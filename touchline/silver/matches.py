"""Parse, validate and deduplicate match documents into one row per played match."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.football import match_result, match_slug
from touchline.functions.names import canonical_name
from touchline.functions.text import parse_timestamp, season_id, parse_integer
from touchline.operators.bundles import Buckets, KeyedBuckets
from touchline.operators.frames import repartition_for_parsing, union_all
from touchline.operators.merge import upsert
from touchline.operators.strict_json import parse_json_object
from touchline.silver.records import RecordRules
from touchline.tables import MATCH_DOCUMENTS, RAW_MATCHES

# Later loads may update the score columns; fixture columns are immutable after insert.
SCORE_COLUMNS = ("home_goals", "away_goals", "result", "match_slug")
FIXTURE_COLUMNS = ("competition", "season_id", "match_date", "home_team", "away_team")

MATCH_RULES = RecordRules(
    RAW_MATCHES,
    key=("match_id",),
    keyless="no_match_id",
    blank="home_goals IS NULL",
    faults={
        "bad_season": "season_id IS NULL",
        "bad_date": "match_date IS NULL",
        "no_team": "home_team IS NULL OR away_team IS NULL",
        "no_away_goals": "away_goals IS NULL",
        "negative_goals": "home_goals < 0 OR away_goals < 0",
        "same_team": "home_team = away_team",
    },
)

_LEAGUE_KEY = ("competition", "season_id")
_PAIRING_COLUMNS = ("match_id", "home_team", "away_team")

# Read leaf fields as strings and cast them later, so one malformed field does not affect others.
_DOCUMENT_FIELDS = """
    id string,
    utcDate string,
    homeTeam struct<name string, tla string>,
    awayTeam struct<name string, tla string>,
    score struct<winner string, fullTime struct<home string, away string>>
"""


def match_documents(raw_matches: DataFrame) -> DataFrame:
    """Return one record per bronze row, with its payload parsed into typed columns."""
    return parse_match_documents(repartition_for_parsing(raw_matches, "id")).selectExpr(
        *MATCH_DOCUMENTS.columns
    )


def parse_match_documents(df: DataFrame) -> DataFrame:
    """Parse ``season`` and ``payload`` into typed columns, flagging invalid rows in ``fault``."""
    typed_columns = {
        "season_id": season_id("season"),
        "match_id": parse_integer("document.id", "bigint"),
        "match_date": parse_timestamp("document.utcDate"),
        "reported_winner": F.expr("document.score.winner"),
    }
    for side in ("home", "away"):
        typed_columns[f"{side}_name"] = F.expr(f"document.{side}Team.name")
        typed_columns[f"{side}_tla"] = F.expr(f"document.{side}Team.tla")
        typed_columns[f"{side}_team"] = canonical_name(f"document.{side}Team.name")
        typed_columns[f"{side}_goals"] = parse_integer(
            f"document.score.fullTime.{side}", "int"
        )
    parsed = parse_json_object(df, "payload", _DOCUMENT_FIELDS)
    return MATCH_RULES.inspect(parsed.withColumns(typed_columns))


def with_match_id(df: DataFrame) -> DataFrame:
    """Add ``match_id``, extracting only the id field from each row's ``payload``."""
    parsed = parse_json_object(df, "payload", "id string")
    return parsed.select(
        *df.columns, parse_integer("document.id", "bigint").alias("match_id")
    )


def with_result_and_slug(documents: DataFrame) -> DataFrame:
    """Add the derived ``result`` and ``match_slug`` columns."""
    return documents.withColumns(
        {
            "result": match_result("home_goals", "away_goals"),
            "match_slug": match_slug("match_date", "home_tla", "away_tla"),
        }
    )


def get_played_matches(
    documents: DataFrame, key: Sequence[str] = MATCH_RULES.key
) -> DataFrame:
    """Return one row per match whose latest document has a score and passes validation."""
    accepted = replace(MATCH_RULES, key=tuple(key)).accepted(documents)
    return with_result_and_slug(accepted).selectExpr(
        *key, *FIXTURE_COLUMNS, *SCORE_COLUMNS
    )


def merge_matches(
    existing: DataFrame,
    incoming: DataFrame,
    only_changes: bool = False,
    key: Sequence[str] = MATCH_RULES.key,
) -> DataFrame:
    """Upsert matches, updating only the score columns of existing rows."""
    return upsert(existing, incoming, key, SCORE_COLUMNS, only_changes)


def merge_by_league(
    existing: DataFrame, documents: DataFrame
) -> tuple[DataFrame, Buckets]:
    """Upsert played matches from stored ``documents``; return bucketed rows and their buckets.

    The shuffle that co-locates a match's versions is reused for lookups by bucket.
    """
    fixtures = union_all(
        df.select(*_LEAGUE_KEY, *_PAIRING_COLUMNS) for df in (existing, documents)
    )
    buckets = KeyedBuckets(fixtures, _LEAGUE_KEY, _PAIRING_COLUMNS, MATCH_RULES.key)
    key = ("_bundle", *MATCH_RULES.key)
    incoming = get_played_matches(buckets.gather(documents, MATCH_RULES.latest), key)
    return merge_matches(buckets.label(existing), incoming, key=key), buckets


def build_league_buckets(fixtures: DataFrame) -> Buckets:
    """Bucket matches by competition and season, so each bucket has few distinct teams."""
    return Buckets(fixtures, _LEAGUE_KEY, _PAIRING_COLUMNS)


def get_teams_per_bucket(buckets: Buckets) -> DataFrame:
    """Return one row per bucket (``_bundle``) and ``team`` that plays in it."""
    unpivot_expr = "stack(2, home_team, away_team) AS team"
    return buckets.rows.selectExpr("_bundle", unpivot_expr).distinct()
