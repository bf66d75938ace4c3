"""Validate the declared constraints of multiple tables with a single shuffle.

Each key produces constraint entries from a scan of only its columns. A unique key provides a value
(``holds`` is true), a foreign key references a value of its target key (``holds`` is false), and a
failed row-level check produces a reference that never matches. After aggregation, any value that
is duplicated, or referenced but missing, is a violation. Partial aggregation combines the entries
for hot keys before the shuffle, so no skew handling is needed.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.operators.frames import union_all
from touchline.store.table import Table, TableReader

_MAX_EXAMPLES = 5

# Maps each key type to the entry column that stores its value. Composite keys use "texts".
_VALUE_COLUMN_BY_TYPE = {
    "bigint": "number",
    "date": "day",
    "string": "text",
    "array<string>": "texts",
}


class ConstraintViolation(RuntimeError):
    """Raised when rows staged for publishing violate a declared constraint."""


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("'", "\\'") + "'"


def _constraint_entries(
    df: DataFrame, rule_expr: str, columns: Sequence[str], data_type: str, holds: bool
) -> DataFrame:
    data_type = {"int": "bigint"}.get(data_type, data_type)
    if len(columns) == 1 and data_type in _VALUE_COLUMN_BY_TYPE:
        values = {data_type: columns[0]}
    else:
        values = {
            "array<string>": f"array({', '.join(f'string({name})' for name in columns)})"
        }
    casts = (
        f"CAST({values.get(dtype, 'NULL')} AS {dtype}) AS {name}"
        for dtype, name in _VALUE_COLUMN_BY_TYPE.items()
    )
    return df.selectExpr(f"{rule_expr} AS rule", *casts, f"{holds} AS holds")


def _key_constraint_entries(
    df: DataFrame, columns: Sequence[str], table: Table, key: Sequence[str], holds: bool
) -> DataFrame:
    rule_expr = _quote_sql_string(f"{table.name}({', '.join(key)})")
    return _constraint_entries(df, rule_expr, columns, table.types[key[0]], holds)


def _table_constraint_entries(table: Table, df: DataFrame) -> Iterator[DataFrame]:
    for key in table.unique:
        yield _key_constraint_entries(df, key, table, key, holds=True)
    for name, (target, key) in table.foreign_keys.items():
        yield _key_constraint_entries(
            df.filter(f"{name} IS NOT NULL"), [name], target, [key], holds=False
        )
    if rules := [*(f"{name} IS NOT NULL" for name in table.required), *table.checks]:
        labels = ", ".join(
            f"IF(NOT ({r}), {_quote_sql_string(f'{table.name}: {r}')}, NULL)"
            for r in rules
        )
        invalid_df = df.filter(" OR ".join(f"NOT ({rule})" for rule in rules))
        yield _constraint_entries(
            invalid_df, f"explode(array_compact(array({labels})))", [], "", holds=False
        )


def find_violations(
    written_tables: Mapping[Table, DataFrame], reader: TableReader
) -> DataFrame:
    """Return constraint violations as ``rule``, ``value``, ``problem`` and ``row_count``.

    Foreign key targets that are not in ``written_tables`` are read from ``reader``.
    """
    external_keys = {
        (target, key)
        for table in written_tables
        for target, key in table.foreign_keys.values()
        if target not in written_tables
    }
    entries = [
        entry
        for table, df in written_tables.items()
        for entry in _table_constraint_entries(table, df)
    ]
    entries += [
        _key_constraint_entries(reader.read(t), [key], t, [key], holds=True)
        for t, key in external_keys
    ]
    return (
        union_all(entries)
        .groupBy("rule", *_VALUE_COLUMN_BY_TYPE.values())
        .agg(F.expr("count_if(holds) AS held"), F.expr("count_if(NOT holds) AS needed"))
        .filter("held != 1")
        .selectExpr(
            "rule",
            "coalesce(texts, array(coalesce(text, string(number), string(day)))) AS value",
            "CASE WHEN held > 1 THEN 'repeated' WHEN size(value) > 0 THEN 'unknown' "
            "ELSE 'broken' END AS problem",
            "IF(held > 1, held, needed) AS row_count",
        )
    )


def enforce_constraints(
    written_tables: Mapping[Table, DataFrame], reader: TableReader
) -> None:
    """Raise ``ConstraintViolation`` with a few examples if any constraint is violated."""
    if not any(
        t.unique or t.foreign_keys or t.required or t.checks for t in written_tables
    ):
        return
    examples = (
        find_violations(written_tables, reader)
        .orderBy("rule", "value")
        .take(_MAX_EXAMPLES)
    )
    if examples:
        lines = [
            f"{v.rule} {v.problem} {v.value or ''} in {v.row_count} row(s)"
            for v in examples
        ]
        raise ConstraintViolation("\n  ".join(["Nothing was published:", *lines]))
