"""The end-to-end pipeline run: ingest, silver load and gold load, each followed by a quality gate.

Progress is persisted after every stage, so another process can resume a halted or crashed run
from the stored state alone.
"""

from __future__ import annotations

import logging
import uuid
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame

from touchline import tables as t
from touchline.config import LeagueRules, Scope
from touchline.operators.frames import create_literal_df
from touchline.plans.gold_load import load_gold
from touchline.plans.ingest import append_delivery
from touchline.plans.silver_load import load_silver
from touchline.quality import gates
from touchline.quality.gates import GateFailure
from touchline.sources.landing import LandingFolder
from touchline.store.layer import Draft
from touchline.store.table import row_counts
from touchline.warehouse import Warehouse

logger = logging.getLogger(__name__)

STAGES = (
    "ingest",
    "bronze_gate",
    "load_silver",
    "silver_gate",
    "load_gold",
    "gold_gate",
)

_LAST_INGEST = "last_ingest"


@dataclass(frozen=True)
class RunSettings:
    """Configuration for a pipeline run.

    Attributes:
        landing: The landing folder to ingest from. If omitted, bronze is used as is.
        enforce_gates: Whether issues halt the run. They are stored either way.
    """

    landing: str | None = None
    scope: Scope = Scope.parse()
    rules: LeagueRules = LeagueRules()
    enforce_gates: bool = True


@dataclass
class StageResult:
    """The outcome of a stage: ``rows`` per table for a load, or the ``issues`` count for a gate."""

    stage: str
    attempt: int
    rows: dict[str, int] | None = None
    issues: int | None = None
    examples: list[str] = field(default_factory=list)
    halted: bool = False
    waiver: str | None = None


@dataclass
class Run:
    """One execution of the pipeline stages. A warehouse persists the state of its latest run."""

    warehouse: Warehouse
    settings: RunSettings
    run_id: str
    results: list[StageResult]

    @classmethod
    def start(cls, warehouse: Warehouse, settings: RunSettings = RunSettings()) -> Run:
        """Create and persist a new run without executing any stages."""
        run = cls(warehouse, settings, str(uuid.uuid4()), [])
        with warehouse.runs.publish() as state:
            run._save(state, [])
        return run

    @classmethod
    def latest(cls, warehouse: Warehouse) -> Run:
        """Restore the warehouse's latest run from its stored state."""
        notes = warehouse.runs.snapshot().notes
        if not notes:
            raise LookupError(f"No run has been started in {warehouse.root}")
        stored = notes["settings"]
        scope = Scope(**{name: tuple(items) for name, items in stored["scope"].items()})
        settings = RunSettings(
            **stored | {"scope": scope, "rules": LeagueRules(**stored["rules"])}
        )
        results = [StageResult(**result) for result in notes["results"]]
        return cls(warehouse, settings, notes["run_id"], results)

    @property
    def halt(self) -> StageResult | None:
        """The result of the gate currently blocking the run, if any."""
        return next((r for r in self.results if r.halted and r.waiver is None), None)

    def advance(self) -> Run:
        """Run the remaining stages. Raises ``GateFailure`` on a halt that has not been waived."""
        stages = STAGES if self.settings.landing else STAGES[1:]
        self._raise_if_halted()
        for stage in stages[len(self.results) :]:
            result = StageResult(stage, attempt=1 + sum(r.halted for r in self.results))
            with self.warehouse.runs.publish() as state:
                if stage.endswith("_gate"):
                    self._check(result, state)
                else:
                    result.rows = self._load(stage)
                    logger.info("%s: %s", stage, result.rows)
                self._save(state, [*self.results, result])
            self.results.append(result)
            self._raise_if_halted()
        return self

    def waive(self, reason: str) -> Run:
        """Waive the blocking gate's issues so that the run can resume after that gate."""
        if self.halt is None:
            raise LookupError("The run is not halted")
        self.halt.waiver = reason
        with self.warehouse.runs.publish() as state:
            self._save(state, self.results)
        return self

    def report(self) -> DataFrame:
        """Return one row per finished stage."""
        rows = [
            {
                "stage_no": stage_no,
                "stage": result.stage,
                "attempt": result.attempt,
                "status": "halted" if result.halted else "done",
                "issues": result.issues,
                "rows_published": sum(result.rows.values()) if result.rows else None,
            }
            for stage_no, result in enumerate(self.results, start=1)
        ]
        schema = (
            "stage_no int, stage string, attempt int, status string, "
            "issues bigint, rows_published bigint"
        )
        return create_literal_df(self.warehouse.spark, rows, schema)

    def _raise_if_halted(self) -> None:
        if halt := self.halt:
            raise GateFailure(
                halt.stage.removesuffix("_gate"), halt.issues, halt.examples
            )

    def _load(self, stage: str) -> dict[str, int]:
        if stage == "ingest":
            return self._ingest()
        if stage == "load_silver":
            return dict(
                row_counts(load_silver(self.warehouse), t.SILVER_TABLES).collect()
            )
        gold = load_gold(self.warehouse, run_id=self.run_id)
        return dict(row_counts(gold, t.GOLD_TABLES).collect())

    def _ingest(self) -> dict[str, int]:
        """Ingest the delivery. Bronze records the run ID, so a resumed run never ingests twice."""
        last_ingest = self.warehouse.bronze.snapshot().notes.get(_LAST_INGEST, {})
        if last_ingest.get("run_id") != self.run_id:
            delivery = LandingFolder(self.warehouse.spark, self.settings.landing)
            with self.warehouse.bronze.publish() as bronze:
                reports = append_delivery(bronze, delivery, self.settings.scope)
                rows = {report.table.name: report.rows for report in reports}
                last_ingest = bronze.notes[_LAST_INGEST] = {
                    "run_id": self.run_id,
                    "rows": rows,
                }
        return last_ingest["rows"]

    def _check(self, result: StageResult, state: Draft) -> None:
        layer = result.stage.removesuffix("_gate")
        audit_cols = (
            f"'{self.run_id}' AS run_id",
            f"{result.attempt} AS attempt",
            f"'{layer}' AS layer",
        )
        issues = find_layer_issues(
            self.warehouse, layer, self.settings.rules
        ).selectExpr(*audit_cols, "*")
        try:
            gates.enforce(layer, state.append(t.GATE_ISSUES, issues))
            result.issues = 0
        except GateFailure as failure:
            logger.warning(
                "%s: see gate_issues for %d issue(s)", result.stage, failure.count
            )
            result.issues, result.examples = failure.count, failure.examples
            result.halted = self.settings.enforce_gates

    def _save(self, state: Draft, results: list[StageResult]) -> None:
        state.notes.update(
            run_id=self.run_id,
            settings=asdict(self.settings),
            results=list(map(asdict, results)),
        )


def find_layer_issues(
    warehouse: Warehouse, layer: str, rules: LeagueRules = LeagueRules()
) -> DataFrame:
    """Return the data quality issues in the published 'bronze', 'silver' or 'gold' layer."""
    match layer:
        case "bronze":
            return gates.find_bronze_issues(warehouse.bronze.snapshot())
        case "silver":
            return gates.silver_issues(warehouse.silver.snapshot(), rules)
        case "gold":
            return gates.gold_issues(warehouse.gold.snapshot(), rules)
    raise ValueError(f"There is no layer named {layer}")


def run_warehouse(warehouse: Warehouse, settings: RunSettings = RunSettings()) -> Run:
    """Pipeline entry point: start a run and execute it until it completes or a gate halts it."""
    return Run.start(warehouse, settings).advance()
