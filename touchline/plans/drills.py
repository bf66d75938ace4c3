"""Operational drills that exercise critical production procedures on a working copy."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline import tables as t
from touchline.concurrency import run_concurrently
from touchline.functions.names import NAME_FUNCTION
from touchline.gold.dimensions import ROLE_VIEWS
from touchline.operators.frames import create_literal_df, union_all
from touchline.plans.gold_load import load_gold
from touchline.plans.run import Run
from touchline.plans.silver_load import load_silver
from touchline.quality.gates import GateFailure
from touchline.scratch import checkpoint
from touchline.store.table import Table, TableReader, row_counts
from touchline.warehouse import Warehouse


class SimulatedLoadFailure(RuntimeError):
    """Raised by a drill to deliberately interrupt a load."""


def _reopen(warehouse: Warehouse) -> Warehouse:
    """Reopen the warehouse from persisted state only, as a new process would."""
    return Warehouse(warehouse.spark, warehouse.root, warehouse.sql_prefix)


def run_with_waivers(warehouse: Warehouse) -> Run:
    """Run to completion with gates enforced, waiving each halt and resuming from stored state."""
    Run.start(warehouse)
    while True:
        try:
            return Run.latest(_reopen(warehouse)).advance()
        except GateFailure as failure:
            Run.latest(_reopen(warehouse)).waive(
                f"Drill: {failure.count} issue(s) accepted"
            )


def _interrupt_silver_load(warehouse: Warehouse) -> None:
    """Start a silver load and fail it after the teams table is written, before its dependents."""

    def fail_after_teams(table: Table) -> None:
        if table is t.TEAMS:
            raise SimulatedLoadFailure

    try:
        load_silver(warehouse, on_written=fail_after_teams)
    except SimulatedLoadFailure:
        return
    raise RuntimeError("The stopped load did not raise its error")


def restart_drill(warehouse: Warehouse, cut_off: datetime) -> DataFrame:
    """Publish the state as of ``cut_off``, then interrupt, restart and repeat a full load.

    Returns the row count that a reader sees in each table after each ``phase``.
    """

    def count_published_rows(phase: str) -> DataFrame:
        silver = row_counts(warehouse.silver.snapshot(), t.SILVER_TABLES)
        gold = row_counts(warehouse.gold.snapshot(), t.GOLD_TABLES)
        return silver.unionByName(gold).selectExpr(f"'{phase}' AS phase", "*")

    load_silver(warehouse, cut_off=cut_off)
    load_gold(warehouse)
    _interrupt_silver_load(warehouse)
    phase_counts = [count_published_rows("stopped")]
    for phase in ("restarted", "repeated"):
        load_silver(_reopen(warehouse))
        load_gold(_reopen(warehouse))
        phase_counts.append(count_published_rows(phase))
    return union_all(phase_counts)


def reset_drill(warehouse: Warehouse, data_dir: str) -> DataFrame:
    """Set up and load a warehouse, set it up again, tear it down, and set it up once more.

    Returns each table's row counts before and after the teardown, and whether it was dropped.
    """

    def count_rows(alias: str) -> DataFrame:
        return union_all(
            row_counts(layer.snapshot(), tables).selectExpr(
                f"'{name}' AS layer", "table_name", f"row_count AS {alias}"
            )
            for name, layer, tables in warehouse.layers()
        )

    warehouse.set_up()
    warehouse.attach_bronze(data_dir)
    load_silver(warehouse)
    load_gold(warehouse)
    warehouse.set_up()
    counts_before = checkpoint(count_rows("rows_before"))
    warehouse.tear_down()
    dropped_tables = [
        table.name
        for name, layer, tables in warehouse.layers()
        for table in tables
        if not layer.snapshot().has(table)
        and not warehouse.spark.catalog.tableExists(
            f"{warehouse.sql_prefix}{name}.{table.name}"
        )
    ]
    warehouse.set_up()
    return counts_before.withColumn(
        "dropped", F.col("table_name").isin(dropped_tables)
    ).join(count_rows("rows_after"), ["layer", "table_name"])


def _inspect_catalog(session: SparkSession, warehouse: Warehouse) -> list[dict]:
    """Report whether each persistent catalog object is visible to ``session``, and its row count."""
    prefix, objects = warehouse.sql_prefix, [("gold", view) for view in ROLE_VIEWS]
    objects += [
        (layer, table.name)
        for layer, _, tables in warehouse.layers()
        for table in tables
    ]
    queries = {
        name: f"count(*) FROM {prefix}{layer}.{name}"
        for layer, name in objects
        if session.catalog.tableExists(f"{prefix}{layer}.{name}")
    }
    udf_name = f"{prefix}silver.{NAME_FUNCTION}"
    # A session caches the functions it has used, so only a new session checks the metastore.
    if session.newSession().catalog.functionExists(udf_name):
        queries["name_rule"] = (
            f"count(DISTINCT {udf_name}(raw_wiki_club)) FROM {prefix}raw.raw_stadiums"
        )
    statement = " UNION ALL ".join(
        f"SELECT '{name}', {sql}" for name, sql in queries.items()
    )
    counts = dict(session.sql(statement).collect()) if queries else {}
    return [
        dict(
            layer=layer,
            object_name=name,
            present=name in counts,
            row_count=counts.get(name),
        )
        for layer, name in [*objects, ("silver", "name_rule")]
    ]


def catalog_drill(
    warehouse: Warehouse, archive: TableReader, cut_off: datetime
) -> DataFrame:
    """Set up, load the raw rows ingested before ``cut_off``, load the rest, and tear down.

    Returns what a separate session sees through the SQL catalog after each ``phase``.
    """

    def load_batch(condition: Column) -> None:
        with warehouse.bronze.publish() as bronze:
            batch = {
                table: archive.read(table).filter(condition)
                for table in t.BRONZE_TABLES
            }
            appends = (
                partial(bronze.append, table, rows) for table, rows in batch.items()
            )
            run_concurrently(bronze.spark, *appends)
        load_silver(warehouse)
        load_gold(warehouse)

    is_before_cut_off = F.col("ingested_at") < F.lit(cut_off)
    phases = {
        "set_up": warehouse.set_up,
        "first_load": partial(load_batch, is_before_cut_off),
        "second_load": partial(load_batch, ~is_before_cut_off),
        "torn_down": warehouse.tear_down,
    }
    session = warehouse.spark.newSession()
    results = []
    for phase, action in phases.items():
        action()
        results += [
            {"phase": phase, **row} for row in _inspect_catalog(session, warehouse)
        ]
    schema = "phase string, layer string, object_name string, present boolean, row_count bigint"
    return create_literal_df(warehouse.spark, results, schema)
