"""Parse JSON text once per row, accepting only text that is valid from start to end.

``from_json`` stops after the first value, so it accepts '{"id": 1} junk'. To detect this, the text
is wrapped in an array and followed by a sentinel, which parses as the second element only if the
text is exactly one value. The sentinel and the array's key are random, so input cannot spoof them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

_SENTINEL_KEY = f"seal_{uuid.uuid4().hex[:16]}"

_JSON_OPTIONS = """
    'allowSingleQuotes', 'false',
    'allowNonNumericNumbers', 'false',
    'columnNameOfCorruptRecord', 'misfit'
"""


def _parse_wrapped_sql(json_col: str, sentinel: str, schema: str) -> str:
    wrapped = f"""concat('{{"{_SENTINEL_KEY}":[', {json_col}, ',{sentinel}]}}')"""
    return f"from_json({wrapped}, '{_SENTINEL_KEY} {schema}', map({_JSON_OPTIONS}))"


def _is_valid_json_sql(json_col: str) -> str:
    """Build a SQL predicate that checks ``json_col`` holds exactly one JSON value, of any type."""
    elements = _parse_wrapped_sql(json_col, f'"{_SENTINEL_KEY}"', "array<string>")
    return f"get({elements}.{_SENTINEL_KEY}, 1) <=> '{_SENTINEL_KEY}'"


def parse_json_object(df: DataFrame, json_col: str, fields: str) -> DataFrame:
    """Add ``valid_json`` and ``document``, a struct with ``fields`` parsed from ``json_col``.

    ``document`` is null unless the text is a valid JSON object. A field that does not match the
    schema is null and does not affect the others. Only rows with a schema mismatch or malformed
    JSON are parsed again, to distinguish the two cases.
    """
    schema = f"array<struct<{fields}, {_SENTINEL_KEY} boolean>>, misfit string"
    parsed = _parse_wrapped_sql(json_col, f'{{"{_SENTINEL_KEY}":true}}', schema)
    matches_schema = f"_envelope.misfit IS NULL AND get(_envelope.{_SENTINEL_KEY}, 1).{_SENTINEL_KEY}"
    # The generator blocks predicate pushdown, which would copy the parsing into each filter.
    return df.selectExpr(
        "*", f"explode_outer(array({parsed})) AS _envelope"
    ).selectExpr(
        "* EXCEPT (_envelope)",
        f"IF({matches_schema}, true, {_is_valid_json_sql(json_col)}) AS valid_json",
        f"IF(valid_json, get(_envelope.{_SENTINEL_KEY}, 0), NULL) AS document",
    )
