"""Diff two published gold versions, ignoring surrogate keys, which each refresh regenerates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from touchline import tables as t
from touchline.gold.standings import TEAM_SEASON_KEYS
from touchline.operators.frames import union_all
from touchline.operators.key_set import KeySet
from touchline.store.table import Table, TableReader

# Columns that identify a row and remain stable across refreshes.
_NATURAL_KEYS = {
    t.DIM_TEAM: ("canonical_name",),
    t.DIM_SEASON: ("season_id",),
    t.DIM_DATE: ("date_key",),
    t.DIM_STADIUM: ("team_name", "stadium_name"),
    t.FCT_MATCH: ("match_id",),
    t.FCT_TEAM_SEASON: TEAM_SEASON_KEYS,
}
_KEY_COLUMNS = ("key_1", "key_2", "key_3")
_VERSION_LABELS = ("old", "new")


def gold_changes(before: TableReader, after: TableReader) -> DataFrame:
    """Return one row per inserted, deleted or updated natural key, with old and new values."""
    return union_all(_diff_table(table, before, after) for table in _NATURAL_KEYS)


def _is_surrogate_key(column: str) -> bool:
    return column == "team_id" or (column.endswith("_key") and column != "date_key")


def _find_changed_keys(
    versions: Sequence[DataFrame],
    natural_key: Sequence[str],
    value_columns: Sequence[str],
) -> KeySet:
    """Find changed keys by comparing 64-bit row hashes, to avoid shuffling the value columns."""
    # xxhash64 skips nulls, so include a null indicator for each column.
    hash_expr = (
        f"xxhash64({', '.join(f'{name} IS NULL, {name}' for name in value_columns)})"
    )
    old, new = (
        df.selectExpr(*natural_key, f"{hash_expr} AS {label}")
        for df, label in zip(versions, _VERSION_LABELS)
    )
    return KeySet(
        old.join(new, list(natural_key), "full")
        .filter("NOT old <=> new")
        .select(*natural_key)
    )


def _diff_table(table: Table, before: TableReader, after: TableReader) -> DataFrame:
    natural_key = _NATURAL_KEYS[table]
    value_columns = sorted(
        name
        for name in table.columns
        if name not in natural_key and not _is_surrogate_key(name)
    )
    versions = before.read(table), after.read(table)
    if table is t.FCT_MATCH:
        versions = map(
            _find_changed_keys(versions, natural_key, value_columns).narrow, versions
        )
    old, new = (
        df.selectExpr(*natural_key, f"struct({', '.join(value_columns)}) AS {label}")
        for df, label in zip(versions, _VERSION_LABELS)
    )
    key_exprs = [*(f"string({name})" for name in natural_key), "''", "''"]
    diff_exprs = ", ".join(
        f"IF(old.{name} <=> new.{name}, NULL, '{name}')" for name in value_columns
    )
    changed_columns_expr = f"array_compact(array({diff_exprs}))"
    return (
        old.join(new, list(natural_key), "full")
        .filter("NOT old <=> new")
        .selectExpr(
            f"'{table.name}' AS table_name",
            *(f"{expr} AS {name}" for expr, name in zip(key_exprs, _KEY_COLUMNS)),
            "IF(old IS NULL, 'inserted', IF(new IS NULL, 'deleted', 'updated')) AS change",
            f"IF(change = 'updated', {changed_columns_expr}, array()) AS changed_columns",
            "to_json(old) AS old_values",
            "to_json(new) AS new_values",
        )
    )
