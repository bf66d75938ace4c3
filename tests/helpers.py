"""Test helpers for building small DataFrames and comparing results regardless of row order."""

from __future__ import annotations

import io
import json
import re
from collections import Counter
from collections.abc import Collection, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from touchline.crosscheck import render_crosscheck_sql
from touchline.store.table import Table


def utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def create_df(
    spark: SparkSession, schema: str, records: Iterable[Sequence | Mapping]
) -> DataFrame:
    """Create a DataFrame from tuples or mappings. Missing fields default to null."""
    struct = StructType.fromDDL(schema)
    row_dicts = [
        r if isinstance(r, Mapping) else dict(zip(struct.names, r)) for r in records
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(struct)), struct
    )


class FakeTableReader:
    """Table reader backed by in-memory test rows. Unspecified tables are empty."""

    def __init__(self, spark: SparkSession, records: Mapping[Table, Iterable]) -> None:
        self._spark = spark
        self._frames = {
            t: create_df(spark, t.schema, rows) for t, rows in records.items()
        }

    def read(self, table: Table) -> DataFrame:
        return (
            self._frames[table] if table in self._frames else table.empty(self._spark)
        )


def document(
    match_id, home="A", away="B", goals=(1, 0), date="2024-09-01T15:00:00Z"
) -> str:
    """Build a synthetic JSON match payload in the feed's format."""
    return json.dumps(
        {
            "id": match_id,
            "utcDate": date,
            "homeTeam": {"name": home, "tla": "HOM"},
            "awayTeam": {"name": away, "tla": "AWY"},
            "score": {"fullTime": dict(zip(("home", "away"), goals))},
        }
    )


def raw_match(
    row_id: int, payload: str, day: str = "2024-09-02", season: str = "2024"
) -> dict:
    """Build a bronze match row for the ingestion run on ``day``."""
    lineage = {"id": row_id, "run_id": f"run-{day}", "ingested_at": utc(day)}
    return {**lineage, "competition": "GB1", "season": season, "payload": payload}


def _normalize_value(value):
    if isinstance(value, datetime):
        tz_aware = value if value.tzinfo else value.replace(tzinfo=timezone.utc)
        return tz_aware.astimezone(timezone.utc)
    if isinstance(value, float):
        return float(f"{round(value, 10):.10g}")
    return (
        tuple(map(_normalize_value, value))
        if isinstance(value, (list, tuple))
        else value
    )


def rows(df: DataFrame) -> list[tuple]:
    """Collect rows as sorted tuples, with timestamps in UTC and floats rounded to ten digits."""
    tuples = map(
        _normalize_value, zip(*(column.to_pylist() for column in df.toArrow().columns))
    )
    return sorted(tuples, key=lambda row: [(value is not None, value) for value in row])


def assert_same_rows(df: DataFrame, expected_rows: Iterable[Sequence]) -> None:
    actual = Counter(rows(df))
    expected = Counter(map(_normalize_value, expected_rows))
    assert (
        actual == expected
    ), f"surplus {[*actual - expected][:5]}, missing {[*expected - actual][:5]}"


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
    return connection


def fetch_crosscheck_records(data_dir: str, query_name: str) -> list[dict]:
    """Run the named cross-check query in DuckDB and return its rows as dicts."""
    cursor = connect_duckdb(data_dir).execute(render_crosscheck_sql(query_name))
    column_names = [column[0] for column in cursor.description]
    return [dict(zip(column_names, row)) for row in cursor.fetchall()]


def assert_matches_sql(df: DataFrame, data_dir: str, query_name: str) -> None:
    cursor = connect_duckdb(data_dir).execute(render_crosscheck_sql(query_name))
    assert df.columns == [column[0] for column in cursor.description]
    assert_same_rows(df, cursor.fetchall())


def get_executed_plan(df: DataFrame) -> str:
    """Execute ``df`` and return the final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def get_shuffled_columns(df: DataFrame) -> list[set[str]]:
    """Return the input column names of each shuffle in the physical plan."""
    with redirect_stdout(io.StringIO()) as plan:
        df.explain("formatted")
    exchange_inputs = re.findall(
        r"^\(\d+\) Exchange\nInput.*", plan.getvalue(), re.MULTILINE
    )
    return [set(re.findall(r"(\w+)#", columns)) for columns in exchange_inputs]


def counted(df: DataFrame, read_counter: Accumulator) -> DataFrame:
    """Return the same rows, incrementing ``read_counter`` each time a row is computed."""
    count_udf = F.udf(
        lambda: read_counter.add(1) or True, "boolean"
    ).asNondeterministic()
    return df.where(count_udf())


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in values:
            spark.conf.unset(name)


def brute_force_similar_pairs(
    left: Iterable[str], right: Collection[str], limit: int
) -> list[tuple]:
    """Return all pairs within ``limit`` edits, with their edit distance, by brute force."""

    def edit_distance(a: str, b: str) -> int:
        costs = list(range(len(b) + 1))
        for i, x in enumerate(a, start=1):
            prev_costs, costs = costs, [i]
            for j, y in enumerate(b):
                costs.append(
                    min(prev_costs[j] + (x != y), prev_costs[j + 1] + 1, costs[j] + 1)
                )
        return costs[-1]

    pairs = ((a, b) for a in left for b in right if abs(len(a) - len(b)) <= limit)
    return [
        (a, b, distance) for a, b in pairs if (distance := edit_distance(a, b)) <= limit
    ]
