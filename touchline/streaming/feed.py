"""Streaming jobs that ingest match feed responses into bronze and monitor feed health."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline import tables as t
from touchline.config import Scope
from touchline.functions.dates import utc_week_start
from touchline.plans.ingest import append_match_feed
from touchline.silver.matches import match_documents
from touchline.store.layer import Draft, Layer
from touchline.store.table import TableReader
from touchline.streaming.change_log import ChangeLog
from touchline.streaming.job import StreamJob

_IS_UNREADABLE = " OR ".join(
    f"{name} IS NULL"
    for name in ("match_id", "season_id", "match_date", "home_name", "away_name")
)
_MAX_DELAY_MICROS = 14 * 24 * 60 * 60 * 1_000_000
_MAX_UNREADABLE_PERCENT = 5

FEED_HEALTH = ChangeLog(
    "feed_health",
    {
        "competition": "string",
        "week_start": "date",
        "documents": "bigint",
        "unreadable": "bigint",
        "unplayed": "bigint",
        "delayed": "bigint",
        "alert": "boolean",
    },
    key=["competition", "week_start"],
)


class FeedToBronze(StreamJob):
    """Appends feed responses to bronze, one ingest run per batch, and quarantines failed ones."""

    name = "feed_to_bronze"
    sources = (t.MATCH_RESPONSES,)

    def __init__(self, layer: Layer, scope: Scope = Scope.parse()) -> None:
        super().__init__(layer)
        self._scope = scope

    def merge(self, batch_df: DataFrame, draft: Draft) -> None:
        append_match_feed(draft, batch_df, self._scope)

    def result(self) -> DataFrame:
        return self.layer.read(t.RAW_MATCHES)


class IngestMonitor(StreamJob):
    """Counts documents, errors and late arrivals per competition and week in Spark's state store."""

    name = "ingest_monitor"
    sources = (t.RAW_MATCHES,)
    output_mode = "update"

    def transform(self, streams: TableReader) -> DataFrame:
        delay_expr = "unix_micros(ingested_at) - unix_micros(match_date)"
        return (
            match_documents(streams.read(t.RAW_MATCHES))
            .groupBy("competition", utc_week_start("ingested_at").alias("week_start"))
            .agg(
                F.expr("count(*) AS documents"),
                F.expr(f"count_if({_IS_UNREADABLE}) AS unreadable"),
                F.expr(
                    f"count_if(NOT ({_IS_UNREADABLE}) AND home_goals IS NULL) AS unplayed"
                ),
                F.expr(f"count_if({delay_expr} > {_MAX_DELAY_MICROS}) AS delayed"),
            )
            .selectExpr(
                "*",
                f"100 * unreadable > {_MAX_UNREADABLE_PERCENT} * documents AS alert",
            )
        )

    def merge(self, batch_df: DataFrame, draft: Draft) -> None:
        FEED_HEALTH.merge(draft, batch_df)

    def result(self) -> DataFrame:
        return FEED_HEALTH.read(self.layer.snapshot())
