"""Command-line interface to run, resume, check and query a warehouse."""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from touchline.config import DEFAULT_SEASONS, Scope
from touchline.plans.gold_load import load_gold, record_changes
from touchline.plans.ingest import ingest_delivery, source_report
from touchline.plans.run import Run, RunSettings, find_layer_issues, run_warehouse
from touchline.plans.silver_load import load_silver
from touchline.quality.gates import GateFailure, enforce
from touchline.session import build_session
from touchline.sources.landing import LandingFolder
from touchline.store.constraints import ConstraintViolation
from touchline.warehouse import Warehouse

_QUERY_PACKAGES = (
    "plans",
    "sources",
    "silver",
    "gold",
    "quality",
    "analytics",
    "linking",
    "models",
    "streaming",
)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of each package's ``queries`` module, keyed by name."""
    modules = [
        importlib.import_module(f"touchline.{name}.queries") for name in _QUERY_PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _set_up(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Create any missing tables."""
    warehouse.set_up()
    if options.attach:
        warehouse.attach_bronze(options.attach)


def _run(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Ingest a delivery, then load silver and gold, with a quality gate after each layer."""
    scope = Scope.parse(options.seasons, options.competitions)
    settings = RunSettings(
        options.landing, scope, enforce_gates=options.gates == "enforce"
    )
    run_warehouse(warehouse, settings).report().show()


def _resume(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Resume the latest run after a crash or a quality gate failure."""
    run = Run.latest(warehouse)
    if options.waive:
        run.waive(options.waive)
    run.advance().report().show()


def _ingest(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Append a delivery to bronze only, and report results per API response, page and season."""
    delivery = LandingFolder(warehouse.spark, options.landing)
    scope = Scope.parse(options.seasons, options.competitions)
    reports = ingest_delivery(warehouse, delivery, scope)
    _write_or_show(source_report(warehouse.bronze.snapshot(), reports), options.output)


def _load(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Load a single layer from its upstream layer."""
    {"silver": load_silver, "gold": load_gold}[options.layer](warehouse)


def _check(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Run the quality gate for a single layer."""
    enforce(options.layer, find_layer_issues(warehouse, options.layer))


def _sql(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Run SQL on the published tables."""
    warehouse.register_sql_names()
    _write_or_show(warehouse.spark.sql(options.statement), options.output)


def _query(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Run a named query on a warehouse or a folder of Parquet tables."""
    _write_or_show(
        discover_queries()[options.name](warehouse.spark, warehouse.root),
        options.output,
    )


def _catalog(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Register the three layers as metastore schemas that are refreshed on every load."""
    (warehouse.drop_names if options.drop else warehouse.export_names)()


def _changes(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Store and show the gold rows that changed since the previous published version."""
    _write_or_show(record_changes(warehouse), options.output)


def _tear_down(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Drop all tables and list the folders left unused."""
    warehouse.tear_down()
    _unused(warehouse, options)


def _unused(warehouse: Warehouse, _: argparse.Namespace) -> None:
    """List the data folders referenced only by earlier versions."""
    for path in warehouse.unused_parts():
        print(path)


def _write_or_show(result: DataFrame, output_path: str | None) -> None:
    if output_path:
        result.write.parquet(output_path)
    else:
        result.show(truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="touchline", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, action: Callable[..., None]) -> argparse.ArgumentParser:
        subparser = commands.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.add_argument("root", help="the warehouse's folder")
        subparser.set_defaults(action=action)
        return subparser

    add_command("set-up", _set_up).add_argument(
        "--attach", help="a folder of existing raw tables"
    )
    run = add_command("run", _run)
    ingest = add_command("ingest", _ingest)
    run.add_argument("--gates", choices=["enforce", "report"], default="enforce")
    for command in (run, ingest):
        command.add_argument(
            "--landing", required=command is ingest, help="the delivery's folder"
        )
        command.add_argument(
            "--seasons", default=DEFAULT_SEASONS, help="start years, with commas"
        )
        command.add_argument(
            "--competitions", default="", help="codes, with commas; default: all"
        )
    add_command("resume", _resume).add_argument(
        "--waive", metavar="REASON", help="accept the halt"
    )
    add_command("load", _load).add_argument("layer", choices=["silver", "gold"])
    add_command("check", _check).add_argument(
        "layer", choices=["bronze", "silver", "gold"]
    )
    sql = add_command("sql", _sql)
    query = add_command("query", _query)
    sql.add_argument("statement")
    query.add_argument(
        "name", choices=sorted(discover_queries()), metavar="name", help="%(choices)s"
    )
    for command in (sql, query, ingest, add_command("changes", _changes)):
        command.add_argument(
            "--output", help="a new folder for the whole result; default: a preview"
        )
    add_command("catalog", _catalog).add_argument(
        "--drop", action="store_true", help="remove them"
    )
    add_command("unused", _unused)
    add_command("tear-down", _tear_down)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. Return 1 if a quality gate or constraint fails, or a file is missing."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("touchline").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    try:
        options.action(Warehouse(spark, options.root), options)
    except (GateFailure, ConstraintViolation, FileNotFoundError) as error:
        print(error, file=sys.stderr)
        return 1
    return 0
