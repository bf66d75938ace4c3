"""Entry points that run each write job on a working copy of the tables in ``data_dir``.

The copy is a scratch warehouse; the input files are never modified.
"""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from touchline import tables as t
from touchline.concurrency import run_concurrently
from touchline.config import DEFAULT_CUT_OFF, DEFAULT_SEASONS, Scope
from touchline.gold.reports import build_league_report
from touchline.plans import drills, gold_load, silver_load
from touchline.plans.run import RunSettings, run_warehouse
from touchline.scratch import scratch_path
from touchline.silver.matches import with_match_id
from touchline.sources.parquet import ParquetFolderReader
from touchline.store.table import Table, row_counts
from touchline.warehouse import Warehouse


def load_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the conformed layer and return the row count of each of its tables."""
    published = silver_load.load_silver(Warehouse.working_copy(spark, data_dir))
    return row_counts(published, t.SILVER_TABLES)


def load_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish silver, then the star schema, and return the row count of each gold table."""
    warehouse = Warehouse.working_copy(spark, data_dir)
    silver_load.load_silver(warehouse)
    return row_counts(gold_load.load_gold(warehouse), t.GOLD_TABLES)


def warehouse_gated_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run with gates enforced, waiving each halt and resuming; return each stage's result."""
    return drills.run_with_waivers(Warehouse.working_copy(spark, data_dir)).report()


def warehouse_restart(
    spark: SparkSession, data_dir: str, cut_off: datetime = DEFAULT_CUT_OFF
) -> DataFrame:
    """Interrupt, restart and repeat a load; return the published row counts after each phase."""
    return drills.restart_drill(Warehouse.working_copy(spark, data_dir), cut_off)


def warehouse_reset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set up, load, tear down and set up again; return each table's row count before and after."""
    return drills.reset_drill(Warehouse.scratch(spark, sql_prefix="drill_"), data_dir)


def warehouse_sql_catalog(
    spark: SparkSession, data_dir: str, cut_off: datetime = DEFAULT_CUT_OFF
) -> DataFrame:
    """Report the persistent catalog objects a SQL user sees after setup, two loads and teardown."""
    warehouse = Warehouse.scratch(spark, sql_prefix="catalog_drill_")
    return drills.catalog_drill(
        warehouse, ParquetFolderReader(spark, data_dir), cut_off
    )
