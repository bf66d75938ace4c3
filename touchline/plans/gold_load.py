"""Rebuild the star schema from silver and publish it atomically."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline import tables as t
from touchline.concurrency import memoize_action, run_concurrently
from touchline.gold import dimensions, facts
from touchline.gold.changes import gold_changes
from touchline.store.layer import Snapshot
from touchline.store.table import Table, TableReader, with_referenced
from touchline.warehouse import Warehouse, register_role_views

logger = logging.getLogger(__name__)

# Maps each gold table to its builder function and the silver and gold tables it depends on.
_TABLE_BUILDERS = {
    t.DIM_TEAM: (dimensions.team_dimension, [t.TEAMS]),
    t.DIM_SEASON: (dimensions.season_dimension, [t.SEASONS]),
    t.DIM_DATE: (dimensions.date_dimension, [t.MATCHES]),
    t.DIM_STADIUM: (dimensions.stadium_dimension, [t.STADIUM_HISTORY, t.TEAMS]),
    t.FCT_MATCH: (
        facts.match_facts,
        [t.MATCHES, t.DIM_TEAM, t.DIM_SEASON, t.DIM_STADIUM],
    ),
    t.FCT_TEAM_SEASON: (
        facts.team_season_facts,
        [t.MATCHES, t.TEAM_MARKET_VALUES, t.DIM_TEAM, t.DIM_SEASON],
    ),
}


def load_gold(
    warehouse: Warehouse,
    tables: Iterable[Table] = t.GOLD_TABLES,
    silver: TableReader | None = None,
    run_id: str | None = None,
) -> Snapshot:
    """Replace gold with ``tables`` and the dimensions they reference; return the new snapshot.

    Surrogate keys restart at 1, so nothing from the previous gold layer is kept. Reads the
    warehouse's published silver layer unless ``silver`` is given. The snapshot's notes record
    ``run_id``, which is generated if omitted.
    """
    source = silver or warehouse.silver.snapshot()
    with warehouse.gold.publish() as gold:
        gold.clear()
        gold.notes["run_id"] = run_id or str(uuid.uuid4())

        def write_table(table: Table) -> DataFrame:
            build, dependencies = _TABLE_BUILDERS[table]
            inputs = [
                writes[dep]() if dep in writes else source.read(dep)
                for dep in dependencies
            ]
            rows = gold.replace(table, build(*inputs))
            logger.info("gold: wrote %s", table.name)
            return rows

        writes = {
            table: memoize_action(write_table, table)
            for table in with_referenced(tables)
        }
        run_concurrently(warehouse.spark, *writes.values())

    published = warehouse.gold.snapshot()
    if published.has(t.DIM_TEAM):
        register_role_views(published.read(t.DIM_TEAM), warehouse.sql_prefix)
    return published


def record_changes(warehouse: Warehouse) -> DataFrame:
    """Idempotently record gold's changes since its previous version, and return those rows."""
    current = warehouse.gold.snapshot()
    if "run_id" not in current.notes:
        raise LookupError(f"No gold has been loaded in {warehouse.root}")
    run_id = current.notes["run_id"]
    if warehouse.changes.snapshot().notes.get("gold_version") != current.version:
        changes = gold_changes(warehouse.gold.snapshot(current.version - 1), current)
        with warehouse.changes.publish() as change_feed:
            change_feed.append(
                t.GOLD_CHANGES, changes.withColumn("run_id", F.lit(run_id))
            )
            change_feed.notes["gold_version"] = current.version
    return warehouse.changes.read(t.GOLD_CHANGES).filter(F.col("run_id") == run_id)
