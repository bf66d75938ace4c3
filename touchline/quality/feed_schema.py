"""Profile fields and types in raw documents to detect schema drift hidden by a fixed projection."""

import json
import sys

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.operators.frames import repartition_for_parsing

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    float: "number",
    bool: "boolean",
}


def _reject_json_constant(constant: str) -> None:
    raise ValueError(f"{constant} is no JSON value")


def _infer_payload_schema(payload: str, decoder: json.JSONDecoder) -> str:
    """Return the distinct (path, type) pairs in a payload as a JSON string."""
    try:
        queue, fields = [("$", decoder.decode(payload))], set()
    except (ValueError, RecursionError):
        queue, fields = [], {("$", "invalid")}
    for path, value in queue:
        fields.add((path, _JSON_TYPES.get(type(value), "null")))
        if isinstance(value, dict):
            queue += [(f"{path}.{key}", member) for key, member in value.items()]
        elif isinstance(value, list):
            queue += [(f"{path}[]", element) for element in value]
    return json.dumps(sorted(fields))


def profile_schema(raw_matches_df: DataFrame) -> DataFrame:
    """Report how often and when each ``json_path`` and ``json_type`` was seen, at any depth.

    Most documents share a schema, so they are aggregated by schema before exploding into fields.
    """

    @F.arrow_udf("string")
    def infer_schemas(payloads: pa.Array) -> pa.Array:
        decoder = json.JSONDecoder(
            parse_int=float, parse_constant=_reject_json_constant
        )
        return pa.array(
            [_infer_payload_schema(payload.as_py(), decoder) for payload in payloads],
            pa.string(),
        )

    return (
        repartition_for_parsing(raw_matches_df, "id")
        .withColumn("shape", infer_schemas("payload"))
        .groupBy("shape", "run_id")
        .agg(
            F.expr("count(*) AS documents"),
            F.expr("min(ingested_at) AS first_seen"),
            F.expr("max(ingested_at) AS last_seen"),
            F.expr("min(id) AS example_id"),
        )
        .withColumn(
            "field", F.expr("explode(from_json(shape, 'array<array<string>>'))")
        )
        .groupBy(F.expr("field[0] AS json_path"), F.expr("field[1] AS json_type"))
        .agg(
            F.expr("sum(documents) AS documents"),
            F.expr("count(DISTINCT run_id) AS runs"),
            F.expr("min(first_seen) AS first_seen"),
            F.expr("max(last_seen) AS last_seen"),
            F.expr("min(example_id) AS example_id"),
        )
    )
