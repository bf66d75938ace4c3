"""Merge source rows into a target. Keys must not be null, and rows are never deleted."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.operators.joins import disable_broadcast


def insert_if_absent(
    target: DataFrame, source: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Insert one source row per new key. Target columns missing from the source are null."""
    new_rows = source.dropDuplicates(list(keys)).join(target, list(keys), "left_anti")
    return target.unionByName(new_rows, allowMissingColumns=True)


def upsert(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    update_cols: Sequence[str],
    only_changes: bool = False,
) -> DataFrame:
    """Insert rows with new keys; for existing keys overwrite only ``update_cols``, even with null.

    Target columns missing from the source are null in inserted rows. If the source has a duplicate
    key, evaluating the result fails with an error naming that key. With ``only_changes``,
    unchanged target rows are omitted.
    """
    value_cols = [name for name in source.columns if name not in keys]
    error_sql = f"concat('Upsert refused: several rows for ', to_json(struct({', '.join(keys)})))"
    source_by_key = (
        source.groupBy(*keys)
        .agg(
            F.expr(f"first(struct({', '.join(value_cols)})) AS _offer"),
            F.expr("count(*) AS _rows"),
        )
        .filter(f"assert_true(_rows = 1, {error_sql}) IS NULL")
    )

    def merge_column_sql(name: str) -> str:
        if name in update_cols:
            return f"IF(_offer IS NULL, {name}, _offer.{name}) AS {name}"
        if name in value_cols:
            return f"IF(_known, {name}, _offer.{name}) AS {name}"
        return name

    joined = target.withColumn("_known", F.lit(True)).join(
        source_by_key, list(keys), "full"
    )
    if only_changes:
        unchanged = " AND ".join(
            ["_known IS NOT NULL", *(f"{n} <=> _offer.{n}" for n in update_cols)]
        )
        joined = joined.filter(f"_offer IS NOT NULL AND NOT ({unchanged})")
    return joined.selectExpr(*map(merge_column_sql, target.columns))


def label_changes(
    before: DataFrame,
    after: DataFrame,
    keys: Sequence[str],
    compare_cols: Sequence[str],
) -> DataFrame:
    """Add ``outcome`` to ``after``: 'inserted', 'updated' (in ``compare_cols``) or 'unchanged'."""
    state = f"struct({', '.join(compare_cols)})"
    outcome = (
        "CASE WHEN _before IS NULL THEN 'inserted' "
        f"WHEN _before <=> {state} THEN 'unchanged' ELSE 'updated' END AS outcome"
    )
    previous = disable_broadcast(before.selectExpr(*keys, f"{state} AS _before"))
    return after.join(previous, list(keys), "left").selectExpr(*after.columns, outcome)
