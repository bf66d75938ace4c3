"""Maintain the team name cross-reference from all three bronze streams."""

from __future__ import annotations

from pyspark.sql import DataFrame

from touchline import tables as t
from touchline.silver.matches import match_documents
from touchline.silver.teams import XREF_KEY, extract_team_mentions, build_name_xref
from touchline.store.layer import Draft
from touchline.store.table import TableReader
from touchline.streaming.change_log import ChangeLog
from touchline.streaming.job import StreamJob

LIVE_XREF = ChangeLog(
    "live_name_xref",
    {
        "source_name": "string",
        "source_system": "string",
        "canonical_name": "string",
        "first_seen": "timestamp",
    },
    key=XREF_KEY,
)


class NameRegistry(StreamJob):
    """Registers each team name variant, tracking its first-seen time in Spark's state store."""

    name = "name_register"
    sources = t.BRONZE_TABLES
    output_mode = "update"

    def transform(self, streams: TableReader) -> DataFrame:
        raw_matches_df, *other_dfs = map(streams.read, self.sources)
        return build_name_xref(
            extract_team_mentions(match_documents(raw_matches_df), *other_dfs)
        )

    def merge(self, batch_df: DataFrame, draft: Draft) -> None:
        LIVE_XREF.merge(draft, batch_df)

    def result(self) -> DataFrame:
        return LIVE_XREF.read(self.layer.snapshot())
