import json
import shutil
from operator import itemgetter

import pyarrow.parquet as pq
import pytest

from tests import plain_ingest
from tests.helpers import rows, fetch_crosscheck_records, utc
from tests.odd_tables import write_table
from touchline import tables as t
from touchline.cli import main
from touchline.plans.run import Run, run_warehouse
from touchline.quality.gates import GateFailure
from touchline.warehouse import Warehouse


def write_appended_bronze(data_dir, output_dir):
    """Write the raw tables with the new batch appended, without using Spark."""

    def read_records(table):
        return pq.read_table(f"{data_dir}/{table.name}.parquet").to_pylist()

    def sort_by_fetch_time(parsed_rows, table):
        fetched_at = {
            next(iter(row.values())): row["fetched_at"] for row in read_records(table)
        }
        return sorted(parsed_rows, key=lambda row: (fetched_at[row[0]], *row[:2]))

    documents = sort_by_fetch_time(
        plain_ingest.parse_feed_rows(data_dir)[0], t.MATCH_RESPONSES
    )
    stadiums = sort_by_fetch_time(
        plain_ingest.parse_stadium_rows(data_dir)[0], t.STADIUM_PAGES
    )
    raw_columns = [name for name in t.RAW_STADIUMS.columns if name.startswith("raw_")]
    batch = {
        t.RAW_MATCHES: [
            {
                "competition": competition,
                "season": season,
                "payload": json.dumps(payload),
            }
            for _, _, competition, season, payload, _ in documents
        ],
        t.RAW_CLUB_VALUES: sorted(
            fetch_crosscheck_records(data_dir, "club_values"),
            key=itemgetter("season", "raw_team_name"),
        ),
        t.RAW_STADIUMS: [dict(zip(raw_columns, stadium[2:])) for stadium in stadiums],
    }
    for table, new_rows in batch.items():
        lineage = {"run_id": "new", "ingested_at": utc("2999-01-01")}
        appended = [
            {**row, **lineage, "id": 10**9 + n} for n, row in enumerate(new_rows)
        ]
        write_table(output_dir, table, read_records(table) + appended)
    return str(output_dir)


def test_gate_failure_blocks_resume_without_waiver(spark, odd_dir):
    warehouse = Warehouse.working_copy(spark, odd_dir)
    with pytest.raises(GateFailure, match="The bronze gate found 1 issue"):
        run_warehouse(warehouse)
    with pytest.raises(GateFailure, match="n/a as club"):
        Run.latest(Warehouse(spark, warehouse.root)).advance()

    assert warehouse.silver.version() == 0
    issues = warehouse.runs.read(t.GATE_ISSUES).select("layer", "check_name")
    assert rows(issues) == [("bronze", "na_clubs")]


def test_cli_runs_resumes_and_tears_down(spark, odd_dir, tmp_path, capsys):
    root = str(tmp_path / "warehouse")
    input_dir = shutil.copytree(odd_dir, tmp_path / "given")
    original_files = {file: file.read_bytes() for file in input_dir.iterdir()}

    assert main(["set-up", root, "--attach", str(input_dir)]) == 0
    assert main(["run", root]) == 1
    assert main(["resume", root, "--waive", "known placeholders"]) == 1
    assert "The silver gate found" in capsys.readouterr().err
    run = Run.latest(Warehouse(spark, root))
    assert [
        (result.stage, result.attempt, result.waiver) for result in run.results
    ] == [
        ("bronze_gate", 1, "known placeholders"),
        ("load_silver", 2, None),
        ("silver_gate", 2, None),
    ]

    statement = (
        "SELECT count(*) > 0, (SELECT count(*) FROM fct_match) AS facts FROM matches"
    )
    assert main(["sql", root, statement, "--output", str(tmp_path / "answer")]) == 0
    assert rows(spark.read.parquet(str(tmp_path / "answer"))) == [(True, 0)]
    assert main(["query", root, "head_to_head"]) == 0
    assert "team_a" in capsys.readouterr().out

    assert main(["tear-down", root]) == 0
    assert f"{root}/silver/matches/" in capsys.readouterr().out
    assert main(["check", root, "bronze"]) == 1
    assert {file: file.read_bytes() for file in input_dir.iterdir()} == original_files
