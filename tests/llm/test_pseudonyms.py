"""Tests for PII pseudonymisation. All numbers, addresses and keys are synthetic."""

import re
from datetime import date, datetime
from ipaddress import IPv4Address
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.helpers import get_executed_plan, settings
from tests.llm.texts import EDGE_CASE_TEXTS, documents, prose, values
from touchline.llm.pseudonyms import pseudonymise_text, restore_text
from touchline.llm.queries import PSEUDONYM_KEY_CONF, pseudonymised_documents

SECRET_KEY = "made-up 'key'"

PII_KIND_CASES = {
    "4111111111111111": "card",
    "4111-1111-1111-1111": "card",
    "3782 822463 10005": "card",
    "GB82 WEST 1234 5698 7654 32": "iban",
    "DE89370400440532013000": "iban",
    "Jo.Doe81@mail.example.com": "email",
    "+1 (212) 555-0147": "phone",
    "212-555-0147": "phone",
    "+49 30 901820": "phone",
    "078-05-1120": "ssn",
    "192.0.2.44": "ip",
    "1990-12-25": "date",
    "25.12.1990": "date",
    "12/25/1990": "date",
    "25 December 1990": "date",
    "December 25, 1990": "date",
}


def pseudonymise_texts(spark, texts, key=SECRET_KEY):
    return values(documents(spark, list(texts)), pseudonymise_text("text", key))


@pytest.fixture(scope="module")
def pseudonyms(spark):
    results = pseudonymise_texts(
        spark, (f"see {value}, then" for value in PII_KIND_CASES)
    )
    assert [pseudonym.kind for row in results for pseudonym in row.pseudonyms] == list(
        PII_KIND_CASES.values()
    )
    assert all(row.text == f"see {row.pseudonyms[0].value}, then" for row in results)
    return {
        value: row.pseudonyms[0].value for value, row in zip(PII_KIND_CASES, results)
    }


def digits(text):
    return re.sub(r"\D", "", text)


def passes_luhn(number):
    weighted_digits = (
        int(digit) * (1 + i % 2) for i, digit in enumerate(digits(number)[::-1])
    )
    return sum(sum(divmod(term, 10)) for term in weighted_digits) % 10 == 0


def test_pseudonyms_change_value_and_preserve_format(pseudonyms):
    def to_format_mask(text):
        return re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub(r"\d", "9", text)))

    for value, pseudonym in pseudonyms.items():
        assert pseudonym != value
        assert to_format_mask(pseudonym) == to_format_mask(value) or "December" in value


def test_pseudonyms_pass_format_validation(pseudonyms):
    for value, pseudonym in pseudonyms.items():
        if PII_KIND_CASES[value] == "card":
            assert passes_luhn(pseudonym) and pseudonym[0] == value[0]
        if PII_KIND_CASES[value] == "iban":
            iban = pseudonym.replace(" ", "")
            assert int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97 == 1
    IPv4Address(pseudonyms["192.0.2.44"])
    assert pseudonyms["Jo.Doe81@mail.example.com"].endswith("@mail.example.com")


def test_pseudonyms_are_consistent_across_formats(pseudonyms):
    assert digits(pseudonyms["4111-1111-1111-1111"]) == pseudonyms["4111111111111111"]
    assert digits(pseudonyms["+1 (212) 555-0147"]) == "1" + digits(
        pseudonyms["212-555-0147"]
    )
    formats = ["%Y-%m-%d", "%d.%m.%Y", "%m/%d/%Y", "%d %B %Y", "%B %d, %Y"]
    dates = {
        datetime.strptime(pseudonyms[date(1990, 12, 25).strftime(f)], f)
        for f in formats
    }
    assert len(dates) == 1


def test_pseudonyms_depend_on_key_and_empty_key_is_rejected(spark, pseudonyms):
    other_pseudonyms = [
        row.text for row in pseudonymise_texts(spark, PII_KIND_CASES, "another key")
    ]
    assert not set(other_pseudonyms) & set(pseudonyms.values())
    with pytest.raises(ValueError, match="need a key"):
        pseudonymise_text("text", "")


def test_invalid_values_and_edge_case_texts_are_unchanged(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "4111111111111112 GB83 WEST 1234 5698 7654 32",
        "666-05-1120 078-00-1120 256.1.1.1 1.2.3.4.5",
        "2023-02-30 1850-01-01 version 2.0 of 1999, 0.4111111111111111 ab4111111111111111",
    ]
    assert [tuple(row) for row in pseudonymise_texts(spark, texts)] == [
        (text, []) for text in texts
    ]


def test_pseudonymisation_permutes_value_domain(spark):
    addresses = spark.range(10_000).selectExpr(
        "concat_ws('.', id DIV 1000, id DIV 100 % 10, id DIV 10 % 10, id % 10) AS value"
    )
    mapping = dict(
        addresses.select(
            "value", pseudonymise_text("value", SECRET_KEY)["text"]
        ).collect()
    )
    assert set(mapping.values()) == set(mapping)
    assert sum(value == pseudonym for value, pseudonym in mapping.items()) < 8


def test_pseudonymisation_round_trips_edge_case_and_long_texts(spark):
    rng = Random(1)
    fragments = [
        *PII_KIND_CASES,
        "2024-02-29T10:00:00Z",
        *(prose(seed, 400) for seed in range(5)),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("; ".join(rng.choices(fragments, k=k)) for k in (1, 5, 20, 2000)),
    ]
    pseudonymised = documents(spark, texts).withColumn(
        "text", pseudonymise_text("text", SECRET_KEY)["text"]
    )
    assert not any(
        value in values(pseudonymised, "text")[-1]
        for value in ("2024-02-29", "192.0.2.44")
    )
    assert values(pseudonymised, restore_text("text", SECRET_KEY)) == texts


def test_adjacent_values_are_detected_separately(spark):
    (result,) = pseudonymise_texts(
        spark, ["+49 30 901820 4111111111111111 4111111111111112 1990-12-25"]
    )
    assert [pseudonym.kind for pseudonym in result.pseudonyms] == [
        "phone",
        "card",
        "date",
    ]


def test_query_avoids_python_udfs_and_only_changes_documents_with_pii(spark, small_dir):
    with settings(spark, {PSEUDONYM_KEY_CONF: SECRET_KEY}):
        result = pseudonymised_documents(spark, small_dir)
    assert not re.search("Python|Arrow|Pandas", get_executed_plan(result))
    original = spark.read.parquet(f"{small_dir}/documents.parquet").selectExpr(
        "doc_id", "text AS old"
    )
    joined_rows = (
        result.join(original, "doc_id")
        .select("old", "text", F.col("n_replaced") > 0)
        .collect()
    )
    assert all((old != new) == is_changed for old, new, is_changed in joined_rows)
    emails = [
        (email, new)
        for old, new, _ in joined_rows
        for email in re.findall(r"[\w.]+@[\w.]+", old)
    ]
    assert emails and not any(email in new for email, new in emails)
    assert pseudonymise_texts(spark, []) == []
