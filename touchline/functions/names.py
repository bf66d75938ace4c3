"""Team name normalization for joining across sources."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NAME_FUNCTION = "canonical_team_name"

# Matches whitespace and the AFC prefix and FC/AFC suffixes that sources use inconsistently. \z
# matches only at the end of the string, whereas $ would also match before a trailing newline.
_WHITESPACE_AND_AFFIX_PATTERN = r"\s+(?:(?<= )a?fc\z)?|^afc "


def _canonical_name_sql(name: str) -> str:
    normalized = f"replace(replace(lower({name}), '.', ''), '&', 'and')"
    return (
        f"trim(regexp_replace({normalized}, r'{_WHITESPACE_AND_AFFIX_PATTERN}', ' '))"
    )


def canonical_name(name: str) -> Column:
    """Lowercase a team name, map '&' to 'and', and strip dots, FC/AFC affixes and extra spaces."""
    return F.expr(_canonical_name_sql(name))


def name_function_ddl(prefix: str) -> str:
    """Return DDL for ``canonical_name`` as a SQL function, without the leading CREATE.

    Spark inlines the function like a built-in.
    """
    signature = f"{prefix}{NAME_FUNCTION}(name STRING) RETURNS STRING"
    return f"FUNCTION {signature} RETURN {_canonical_name_sql('name')}"
