"""Table definitions and the common interface for reading tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from touchline.operators.frames import union_all

_NOT_NULL = " not null"


@dataclass(frozen=True, eq=False)
class Table:
    """A table's name, schema and constraints.

    Attributes:
        columns: Each column's SQL type, followed by 'not null' if it is required.
        unique: Unique keys, each a tuple of column names.
        checks: SQL check constraints, which must not evaluate to false for any row.
        foreign_keys: Maps a column to the table and unique column that it references.
        partition_by: Columns to partition by on disk, which enables partition pruning.
    """

    name: str
    columns: Mapping[str, str]
    unique: tuple[tuple[str, ...], ...] = ()
    checks: tuple[str, ...] = ()
    foreign_keys: Mapping[str, tuple[Table, str]] = field(default_factory=dict)
    partition_by: tuple[str, ...] = ()

    def __repr__(self) -> str:
        return f"Table({self.name!r})"

    @property
    def types(self) -> dict[str, str]:
        """Each column's SQL type."""
        return {
            name: dtype.removesuffix(_NOT_NULL) for name, dtype in self.columns.items()
        }

    @property
    def required(self) -> list[str]:
        """The columns that must not be null."""
        return [
            name for name, dtype in self.columns.items() if dtype.endswith(_NOT_NULL)
        ]

    @property
    def schema(self) -> str:
        """The schema as a DDL string for Spark readers."""
        return ", ".join(f"{name} {dtype}" for name, dtype in self.types.items())

    @property
    def casts(self) -> list[str]:
        """SQL expressions that cast each column to its declared type."""
        return [
            f"CAST({name} AS {dtype}) AS {name}" for name, dtype in self.types.items()
        ]

    @property
    def empty_sql(self) -> str:
        """A SQL query that returns an empty result with the table's schema."""
        nulls = ", ".join(
            f"CAST(NULL AS {dtype}) AS {name}" for name, dtype in self.types.items()
        )
        # With inline VALUES, the optimizer detects the empty relation before it simplifies
        # the remainder of a join.
        return f"SELECT {nulls} FROM VALUES (0) LIMIT 0"

    def shape(self, df: DataFrame) -> DataFrame:
        """Select and cast the columns of ``df`` to match the table's column order and types."""
        return df.selectExpr(*self.casts)

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame with this schema. The optimizer can eliminate joins with it."""
        return spark.sql(self.empty_sql)


class TableReader(Protocol):
    """A source of tables, such as a directory of files, a published layer or a derived layer."""

    def read(self, table: Table) -> DataFrame:
        """Return the rows of ``table``."""


def with_referenced(tables: Iterable[Table]) -> list[Table]:
    """Return the given tables and the tables referenced by their foreign keys."""
    tables = list(tables)
    referenced = [
        target for table in tables for target, _ in table.foreign_keys.values()
    ]
    return list(dict.fromkeys(referenced + tables))


def row_counts(reader: TableReader, tables: Iterable[Table]) -> DataFrame:
    """Return ``table_name`` and ``row_count`` for each table, as read through ``reader``."""
    return union_all(
        reader.read(table).selectExpr(
            f"'{table.name}' AS table_name", "count(*) AS row_count"
        )
        for table in tables
    )
