"""Squad values per club and season, updated incrementally as player valuations arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame

from touchline import tables as t
from touchline.config import Scope
from touchline.sources.valuations import (
    squad_figures,
    squad_totals,
    valuations_in_scope,
    with_age,
)
from touchline.store.layer import Draft, Layer
from touchline.store.table import TableReader
from touchline.streaming.change_log import ChangeLog
from touchline.streaming.job import StreamJob
from touchline.streaming.latest import track_latest_changes

_SUM_COLUMNS = ("players", "value_sum", "age_sum", "known_ages")

SQUAD_TOTALS = ChangeLog(
    "squad_totals",
    {
        "season_id": "string",
        "club_name": "string",
        **dict.fromkeys(_SUM_COLUMNS, "bigint"),
    },
    key=["season_id", "club_name"],
)


class ClubValuesJob(StreamJob):
    """Updates club totals by retracting superseded player valuations and adding the new ones.

    ``static_reader`` provides the clubs and players tables, which are assumed not to change.
    """

    name = "club_values"
    sources = (t.PLAYER_VALUATIONS,)
    output_mode = "update"

    def __init__(
        self, layer: Layer, static_reader: TableReader, scope: Scope = Scope.parse()
    ) -> None:
        super().__init__(layer)
        self._clubs = static_reader.read(t.CLUBS)
        self._players = static_reader.read(t.PLAYERS)
        self._scope = scope

    def transform(self, streams: TableReader) -> DataFrame:
        valuations_df = valuations_in_scope(
            streams.read(t.PLAYER_VALUATIONS), self._clubs, self._scope
        )
        order_by = ["unix_date(valuation_date)", "market_value_in_eur", "club_id"]
        changes_df = track_latest_changes(
            valuations_df, "player_id", order_by, slot="int(season_id)"
        )
        return squad_totals(
            with_age(changes_df.filter("weight != 0"), self._players), "weight"
        )

    def merge(self, batch_df: DataFrame, draft: Draft) -> None:
        SQUAD_TOTALS.merge(draft, batch_df, remove_if="players = 0")

    def result(self) -> DataFrame:
        return squad_figures(SQUAD_TOTALS.read(self.layer.snapshot()))
