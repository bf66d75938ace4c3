import json
from random import Random

from tests.helpers import get_executed_plan, create_df, rows
from touchline.operators.strict_json import parse_json_object

JSON_SCHEMA = "id string, side struct<name string>"


def parse_texts(spark, texts):
    input_df = create_df(spark, "text string", [(text,) for text in texts])
    parsed_df = parse_json_object(input_df, "text", JSON_SCHEMA)
    parsed_rows = rows(
        parsed_df.select("text", "valid_json", "document.id", "document.side.name")
    )
    return {text: tuple(values) for text, *values in parsed_rows}


def test_type_mismatch_does_not_affect_other_fields(spark):
    texts = ['{"side": "x", "id": 1}', '{"side": [{"name": "x"}], "id": 1}']
    assert parse_texts(spark, texts) == dict.fromkeys(texts, (True, "1", None))


def test_valid_non_object_json_yields_null_fields(spark):
    texts = ["null", "[]", '[{"id": 1}]', '"text"', "5"]
    assert parse_texts(spark, texts) == dict.fromkeys(texts, (True, None, None))


def test_rejects_malformed_json(spark):
    # Synthetic, deliberately malformed inputs.
    texts = [
        None,
        "",
        '{"id": 1} junk',
        '{"id": 1}}',
        '{"id": 1}]',
        '{"id": 1}, {"id": 2}',
        '{"id": 1}, "more": 2',
        '{"id": 1, "side": {"name": "x"}',
        '{"id": 1, "other": NaN}',
        "{'id': 1}",
        '{"id": 1}],"x":[1',
        '{"id": 1}],"content":[{"id": 2}',
        '{"id": 1},{"closed":true}]}',
    ]
    assert parse_texts(spark, texts) == dict.fromkeys(texts, (False, None, None))


def test_matches_python_json_on_fuzzed_documents(spark):
    # Apply random mutations to a synthetic document.
    rng = Random(3)
    valid_json = '{"skip": [1, {"a": "b"}], "side": {"name": "x", "n": [2]}, "id": "7"}'
    texts = set()
    for _ in range(4000):
        text = valid_json
        for _ in range(rng.randint(1, 2)):
            offset = rng.randrange(len(text) + 1)
            length = rng.choice([0, 1, 1, 5])
            text = (
                text[:offset]
                + rng.choice([*'{}[]",: \\x', "", ""])
                + text[offset + length :]
            )
        texts.add(text)

    def parse_with_python(text):
        try:
            document = json.loads(text)
        except ValueError:
            return False, None
        document_id = document.get("id") if isinstance(document, dict) else None
        return True, document_id and str(document_id)

    actual = {text: values[:2] for text, values in parse_texts(spark, texts).items()}
    assert actual == {text: parse_with_python(text) for text in texts}


def test_filter_does_not_reparse_json(spark):
    input_df = spark.range(3).selectExpr("to_json(struct(id)) AS text")
    result_df = parse_json_object(input_df, "text", JSON_SCHEMA).filter(
        "document.id > 0"
    )
    assert get_executed_plan(result_df).count("StructField(misfit") == 1
