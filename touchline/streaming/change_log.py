"""A keyed merge-on-read table to which each micro-batch appends only its changed rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from touchline.operators.frames import get_shuffle_partitions
from touchline.operators.latest import latest_per_key
from touchline.store.layer import Draft, Snapshot
from touchline.store.table import Table

# Tiered compaction merges this many parts of the same tier into one, so write amplification
# grows only logarithmically with the number of batches.
_MERGED_AT_ONCE = 16

_ROWS_PER_TASK = 500_000


class ChangeLog:
    """A log of row changes in which the latest published row for each ``key`` is current."""

    def __init__(
        self, name: str, columns: Mapping[str, str], key: Sequence[str]
    ) -> None:
        self.columns = list(columns)
        self.key = list(key)
        self.table = Table(
            name, {**columns, "version": "bigint", "is_removed": "boolean"}
        )

    def read(self, layer: Snapshot) -> DataFrame:
        """Return the latest row for each key, excluding deleted keys."""
        latest_df = self._latest(layer, layer.parts(self.table))
        return latest_df.filter("NOT is_removed").selectExpr(*self.columns)

    def merge(self, draft: Draft, rows: DataFrame, remove_if: str = "false") -> None:
        """Upsert ``rows`` by key, writing tombstones where the SQL predicate ``remove_if`` is true."""
        version_expr = f"{draft.version} AS version"
        draft.append(
            self.table, rows.selectExpr("*", version_expr, f"{remove_if} AS is_removed")
        )
        metadata_key = f"{self.table.name}.batches"
        batch_count = draft.notes[metadata_key] = draft.notes.get(metadata_key, 0) + 1
        while batch_count % _MERGED_AT_ONCE == 0:
            parts_to_compact = draft.parts(self.table)[-_MERGED_AT_ONCE:]
            draft.replace(
                self.table, self._latest(draft, parts_to_compact), parts_to_compact
            )
            batch_count //= _MERGED_AT_ONCE

    def _latest(self, layer: Snapshot, parts: Sequence[str]) -> DataFrame:
        df = layer.read_parts(self.table, parts)
        if len(parts) <= 1:
            return df
        # Size the sort tasks by row count. Spark uses compressed bytes, which can understate it.
        # Keys are unique within each part, so no deduplication is needed before the shuffle.
        num_partitions = max(
            get_shuffle_partitions(layer.spark), 1 + df.count() // _ROWS_PER_TASK
        )
        return latest_per_key(
            df.repartition(num_partitions, *self.key), self.key, ["version"]
        )
