"""Build the teams table and an auditable name cross-reference from the three sources."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.names import canonical_name
from touchline.operators.frames import union_all
from touchline.operators.keys import fill_missing_keys
from touchline.operators.latest import first_per_key
from touchline.operators.merge import insert_if_absent

# Source system codes for the match feed, valuation files and stadium pages, in priority order.
FEED, VALUATIONS, PAGES = SOURCE_SYSTEMS = ("api", "kaggle", "wiki")

XREF_KEY = ("source_name", "source_system")


def extract_team_mentions(
    documents: DataFrame, raw_club_values: DataFrame, raw_stadiums: DataFrame
) -> DataFrame:
    """Return every mention of a team in bronze, including superseded and invalid rows."""
    sources = [
        (documents, "explode(array(home_name, away_name))", FEED),
        (raw_club_values, "raw_team_name", VALUATIONS),
        (raw_stadiums, "raw_wiki_club", PAGES),
    ]
    return union_all(
        df.selectExpr(
            f"{name_expr} AS source_name", f"'{system}' AS source_system", "ingested_at"
        )
        for df, name_expr, system in sources
    ).filter("source_name IS NOT NULL")


def build_name_xref(mentions: DataFrame) -> DataFrame:
    """Map each source's raw team names to canonical names, with a ``first_seen`` timestamp."""
    return (
        mentions.groupBy(*XREF_KEY)
        .agg(F.expr("min(ingested_at) AS first_seen"))
        .select(
            *XREF_KEY,
            canonical_name("source_name").alias("canonical_name"),
            "first_seen",
        )
    )


def resolve_display_names(xref: DataFrame) -> DataFrame:
    """Select a ``display_name`` per canonical name by source priority, then lexicographically."""
    priority = f"array_position(array{SOURCE_SYSTEMS}, source_system)"
    preferred_names = first_per_key(xref, ["canonical_name"], [priority, "source_name"])
    return preferred_names.selectExpr("canonical_name", "source_name AS display_name")


def insert_new_teams(existing: DataFrame, xref: DataFrame) -> DataFrame:
    """Insert new teams with ids above the current maximum, leaving existing teams unchanged."""
    merged = insert_if_absent(existing, resolve_display_names(xref), ["canonical_name"])
    return fill_missing_keys(merged, existing, "team_id", ["canonical_name"])


def insert_new_xref_entries(existing: DataFrame, xref: DataFrame) -> DataFrame:
    """Insert new cross-reference entries, each with a surrogate key and the load timestamp."""
    incoming = xref.selectExpr(
        *XREF_KEY, "canonical_name", "current_timestamp() AS created_at"
    )
    return fill_missing_keys(
        insert_if_absent(existing, incoming, XREF_KEY), existing, "xref_id", XREF_KEY
    )
