"""Audits of the match upsert: a dry run for incoming data, and drift from a full rebuild."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.operators.joins import skew_join, disable_broadcast
from touchline.operators.latest import latest_per_key
from touchline.silver.matches import (
    FIXTURE_COLUMNS,
    MATCH_RULES,
    SCORE_COLUMNS,
    parse_match_documents,
    with_result_and_slug,
)
from touchline.sources.match_feed import DELIVERY_ORDER

_SCORE_STRUCT = f"struct({', '.join(SCORE_COLUMNS)})"
_FIXTURE_STRUCT = f"struct({', '.join(FIXTURE_COLUMNS)})"


def preview_delivery(incoming_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return the ``effect`` that ingesting and loading ``incoming_df`` would have.

    The result has a row for each match's latest document, and for each document without a match id.
    """
    documents_df = with_result_and_slug(parse_match_documents(incoming_df)).withColumn(
        "keyless",
        F.expr(f"IF({MATCH_RULES.has_key}, NULL, struct(response_id, match_no))"),
    )
    latest_df = latest_per_key(
        documents_df, [*MATCH_RULES.key, "keyless"], DELIVERY_ORDER
    )
    existing_scores_df = disable_broadcast(
        existing_df.selectExpr("match_id", f"{_SCORE_STRUCT} AS stored_score")
    )
    effect_sql = f"""
        CASE WHEN fault IS NOT NULL THEN 'refused'
             WHEN {MATCH_RULES.blank} THEN 'unplayed'
             WHEN stored_score IS NULL THEN 'inserted'
             WHEN stored_score <=> {_SCORE_STRUCT} THEN 'unchanged'
             ELSE 'updated' END
    """
    return skew_join(latest_df, existing_scores_df, ["match_id"]).selectExpr(
        "match_id",
        "competition",
        "response_id",
        "match_no",
        f"{effect_sql} AS effect",
        "fault AS reason",
        "stored_score IS NOT NULL AS is_stored",
    )


def find_upsert_drift(existing_df: DataFrame, rebuilt_df: DataFrame) -> DataFrame:
    """Return stored matches that a rebuild from bronze would drop or give different fixture values.

    Loads never delete a match or update its fixture columns, so drift accumulates over time.
    ``stale_columns`` lists the columns that differ, and is empty for a ``withdrawn`` match.
    """
    rebuilt_fixtures_df = disable_broadcast(
        rebuilt_df.selectExpr("match_id", f"{_FIXTURE_STRUCT} AS rebuilt")
    )
    stale_cols_sql = ", ".join(
        f"IF({name} != rebuilt.{name}, '{name}', NULL)" for name in FIXTURE_COLUMNS
    )
    return (
        existing_df.join(rebuilt_fixtures_df, "match_id", "left")
        .filter(f"NOT rebuilt <=> {_FIXTURE_STRUCT}")
        .selectExpr(
            "match_id",
            "competition",
            "season_id",
            "rebuilt IS NULL AS withdrawn",
            f"array_compact(array({stale_cols_sql})) AS stale_columns",
        )
    )
