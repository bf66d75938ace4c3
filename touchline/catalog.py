"""Persistent views for clients that share the session's metastore, such as BI tools.

Each layer is exposed as a schema of views, e.g. ``gold.fct_match``. The views own no files: each
selects from the parts of one published snapshot and is replaced when the next is published.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import SparkSession

from touchline.functions.names import NAME_FUNCTION, name_function_ddl
from touchline.gold.dimensions import build_team_role_queries
from touchline.store.layer import Layer, is_external_part, partition_values
from touchline.store.table import Table
from touchline.tables import DIM_TEAM, TEAMS


@dataclass(frozen=True)
class LayerSchema:
    """The metastore schema for one layer.

    Includes the name normalization function if the layer has the teams table, and the
    role-playing views if it has ``dim_team``.
    """

    spark: SparkSession
    name: str
    tables: Sequence[Table]

    def show(self, layer: Layer) -> None:
        """Point the views at the current snapshot of ``layer``, creating any missing objects."""
        sql, snapshot = self.spark.sql, layer.snapshot()
        location = f"{layer.folder.uri()}/_schema".replace("'", "\\'")
        sql(f"CREATE SCHEMA IF NOT EXISTS {self.name} LOCATION '{location}'")
        for table in self.tables:
            query = " UNION ALL ".join(
                _build_select_statements(layer, table, snapshot.parts(table))
            )
            sql(
                f"CREATE OR REPLACE VIEW {self.name}.{table.name} AS {query or table.empty_sql}"
            )
        for view, query in self._roles().items():
            sql(f"CREATE VIEW IF NOT EXISTS {self.name}.{view} AS {query}")
        if TEAMS in self.tables and not self.spark.catalog.functionExists(self._rule):
            sql(f"CREATE {name_function_ddl(f'{self.name}.')}")

    def drop(self) -> None:
        """Drop the views and function, dependents first. The schema and other objects remain."""
        if not self.spark.catalog.databaseExists(self.name):
            return
        for view in (*self._roles(), *(table.name for table in reversed(self.tables))):
            self.spark.sql(f"DROP VIEW IF EXISTS {self.name}.{view}")
        if TEAMS in self.tables:
            self.spark.sql(f"DROP FUNCTION IF EXISTS {self._rule}")

    @property
    def _rule(self) -> str:
        return f"{self.name}.{NAME_FUNCTION}"

    def _roles(self) -> dict[str, str]:
        return (
            build_team_role_queries(f"{self.name}.{DIM_TEAM.name}")
            if DIM_TEAM in self.tables
            else {}
        )


def _build_select_statements(
    layer: Layer, table: Table, parts: Sequence[str]
) -> Iterable[str]:
    def build_select(path: str, literals: Mapping[str, str]) -> str:
        columns = (
            f"CAST({literals.get(c, c)} AS {data_type}) AS {c}"
            for c, data_type in table.types.items()
        )
        return f"SELECT {', '.join(columns)} FROM parquet.`{path}`"

    root, unpartitioned_parts = layer.folder.uri(), []
    for part in parts:
        if is_external_part(part):
            missing_columns = table.columns.keys() - set(
                layer.spark.read.parquet(part).columns
            )
            yield build_select(part, dict.fromkeys(missing_columns, "NULL"))
        elif values := partition_values(part):
            yield build_select(
                f"{root}/{part}", {name: repr(value) for name, value in values.items()}
            )
        else:
            unpartitioned_parts.append(part.removeprefix(f"{table.name}/"))
    if unpartitioned_parts:
        yield build_select(
            f"{root}/{table.name}/{{{','.join(unpartitioned_parts)}}}", {}
        )
