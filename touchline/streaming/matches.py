"""Streaming jobs that maintain the matches table and league tables from bronze match documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline import tables as t
from touchline.gold.standings import (
    RESULT_METRICS,
    TEAM_SEASON_KEYS,
    aggregate_results,
    unpivot_team_results,
    with_positions,
    with_derived_totals,
)
from touchline.silver.matches import (
    FIXTURE_COLUMNS,
    MATCH_RULES,
    SCORE_COLUMNS,
    match_documents,
    with_result_and_slug,
)
from touchline.store.layer import Draft
from touchline.store.table import TableReader
from touchline.streaming.change_log import ChangeLog
from touchline.streaming.job import StreamJob
from touchline.streaming.latest import track_latest_changes

_MATCH_COLUMN_TYPES = {
    name: t.MATCHES.types[name]
    for name in ("match_id", *FIXTURE_COLUMNS, *SCORE_COLUMNS)
}
_INGESTED_AT_MICROS = "unix_micros(ingested_at)"

LIVE_MATCHES = ChangeLog("live_matches", _MATCH_COLUMN_TYPES, key=["match_id"])
LIVE_TALLIES = ChangeLog(
    "live_tallies",
    {
        name: t.FCT_TEAM_SEASON.types[name]
        for name in (*TEAM_SEASON_KEYS, *RESULT_METRICS)
    },
    key=TEAM_SEASON_KEYS,
)


def _parse_match_versions(streams: TableReader) -> DataFrame:
    documents_df = match_documents(streams.read(t.RAW_MATCHES)).filter(
        MATCH_RULES.has_key
    )
    is_valid_expr = f"{MATCH_RULES.is_sound} AS is_sound"
    return with_result_and_slug(documents_df).selectExpr(
        *_MATCH_COLUMN_TYPES, "ingested_at", "id", is_valid_expr
    )


class MatchUpsert(StreamJob):
    """Maintains the matches table as if the silver upsert had run after every ingest run.

    A late-arriving row can supersede the version from any run, including the first, which sets the
    fixture columns. State therefore keeps one version per run, and changed matches are recomputed
    from those versions.
    """

    name = "match_upsert"
    sources = (t.RAW_MATCHES,)

    def transform(self, streams: TableReader) -> DataFrame:
        return track_latest_changes(
            _parse_match_versions(streams), "match_id", ["id"], slot=_INGESTED_AT_MICROS
        )

    def merge(self, batch_df: DataFrame, draft: Draft) -> None:
        def build_agg_expr(agg_func: str, columns: tuple[str, ...]) -> str:
            return f"{agg_func}(struct({', '.join(columns)}), ingested_at) FILTER (WHERE is_sound)"

        matches_df = (
            batch_df.filter("weight >= 0")
            .groupBy("match_id")
            .agg(
                F.expr(f"{build_agg_expr('min_by', FIXTURE_COLUMNS)} AS fixture"),
                F.expr(f"{build_agg_expr('max_by', SCORE_COLUMNS)} AS score"),
            )
            .select("match_id", "fixture.*", "score.*")
        )
        LIVE_MATCHES.merge(draft, matches_df, remove_if="result IS NULL")

    def result(self) -> DataFrame:
        return LIVE_MATCHES.read(self.layer.snapshot())


class LiveStandings(StreamJob):
    """Maintains the league tables incrementally, counting only the latest version of each match.

    Each batch retracts superseded versions from the teams' running totals, adds the new versions,
    and publishes the totals that changed. Positions are computed at read time.
    """

    name = "live_standings"
    sources = (t.RAW_MATCHES,)
    output_mode = "update"

    def transform(self, streams: TableReader) -> DataFrame:
        changes_df = track_latest_changes(
            _parse_match_versions(streams), "match_id", [_INGESTED_AT_MICROS, "id"]
        )
        return aggregate_results(
            unpivot_team_results(changes_df.filter("is_sound")),
            TEAM_SEASON_KEYS,
            "weight",
        )

    def merge(self, batch_df: DataFrame, draft: Draft) -> None:
        LIVE_TALLIES.merge(
            draft, with_derived_totals(batch_df), remove_if="matches_played = 0"
        )

    def result(self) -> DataFrame:
        totals_df = with_derived_totals(LIVE_TALLIES.read(self.layer.snapshot()))
        return with_positions(totals_df).select(*t.LEAGUE_TABLE_COLUMNS)
