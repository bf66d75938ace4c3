"""Reference implementations of the queries in plain DuckDB SQL, for tests to compare against.

Each package keeps its statements in ``sql/``. They favour simplicity over scalability, which
makes them an independent check. In a statement, ``{{name}}`` expands to another statement as
a subquery, and ``{{canonical(column)}}`` to the team name normalization expression.
"""

from __future__ import annotations

import re
from pathlib import Path

_PLACEHOLDER = re.compile(r"\{\{(\w+)(?:\(([\w.]+)\))?\}\}")


def render_crosscheck_sql(name: str) -> str:
    """Render the SQL template ``name``. The query expects views named after the input tables."""
    (file,) = Path(__file__).parent.glob(f"*/sql/{name}.sql")
    return _PLACEHOLDER.sub(
        _expand_placeholder, file.read_text(encoding="utf-8").strip()
    )


def _expand_placeholder(placeholder: re.Match[str]) -> str:
    name, argument = placeholder.groups()
    sql = render_crosscheck_sql(name)
    return f"({sql.replace(':argument', argument) if argument else sql})"
