"""Tests for column expressions. All edge-case and malformed strings are synthetic."""

import re
from datetime import date
from decimal import Decimal
from itertools import product

from pyspark.sql import functions as F

from tests.helpers import create_df, rows, utc
from touchline.functions import dates, football, text
from touchline.functions.names import canonical_name
from touchline.warehouse import register_name_function

CANONICAL_NAME_CASES = {
    "AFC Bournemouth": "bournemouth",
    "Brighton & Hove Albion FC": "brighton and hove albion",
    "A.F.C. X F.C.": "x",
    "X AFC FC": "x afc",
    "AFC FC": "fc",
    "AFC ": "",
    "X FC ": "x fc",
    "X FC\n": "x fc",
    " \t X \x0b\r\n Y  FC": "x y",
    "ÅLESUND\u00a0FC": "ålesund\u00a0fc",
    "A\u030alesund": "a\u030alesund",
    None: None,
}


def assert_expression_results(spark, expression, cases, input_type="string"):
    input_df = create_df(spark, f"x {input_type}", [(value,) for value in cases])
    assert dict(rows(input_df.select("x", expression))) == cases


def test_canonical_name(spark):
    assert_expression_results(spark, canonical_name("x"), CANONICAL_NAME_CASES)


def test_affix_removal_takes_precedence_over_whitespace_normalization(spark):
    names = {
        "".join(parts) for parts in product(["", "afc", "fc", "x", " ", "\t"], repeat=5)
    }
    cases = {
        name: " ".join(re.sub(r"^afc | a?fc\Z", "", name).split()) for name in names
    }
    assert_expression_results(spark, canonical_name("x"), cases)


def test_registered_sql_function_matches_canonical_name(spark):
    register_name_function(spark)
    assert_expression_results(
        spark, F.expr("canonical_team_name(x)"), CANONICAL_NAME_CASES
    )


def test_parse_integer_rejects_malformed_and_out_of_range_values(spark):
    valid = {"7": 7, "-1": -1, "007": 7, "2147483647": 2147483647}
    invalid = ["2147483648", "2.0", "1e2", "+1", " 1", "1\n", "", "-", "٣", "w/o", None]
    assert_expression_results(
        spark, text.parse_integer("x", "int"), valid | dict.fromkeys(invalid)
    )


def test_parse_timestamp_requires_date_time_and_offset(spark):
    equivalent_timestamps = [
        "2024-03-01T00:30:00Z",
        "2024-02-29T19:30:00-05:00",
        "2024-03-01T02:30:00+0200",
        "2024-03-01T02:30:00+02",
        "2024-03-01T00:30Z",
        "20240301T003000Z",
    ]
    fractional_timestamps = ["2024-03-01T00:30:00.25Z", "2024-03-01T00:30:00,25Z"]
    invalid = [
        "2024-03-01",
        "2024-03-01T00:30:00",
        "2024-03-01 00:30:00Z",
        "2024-02-30T00:30:00Z",
        "2024-03-01T25:00:00Z",
        "2024-03-01T00:30:00Z\n",
        "2024-0901T15:0000Z",
        "2024-09-01T15:0000Z",
        "2024-09-01T150000Z",
        "20240901T15:00:00Z",
        "TBD",
        None,
    ]
    cases = dict.fromkeys(equivalent_timestamps, utc("2024-03-01T00:30"))
    cases |= dict.fromkeys(fractional_timestamps, utc("2024-03-01T00:30:00.250"))
    assert_expression_results(
        spark, text.parse_timestamp("x"), cases | dict.fromkeys(invalid)
    )


def test_season_id(spark):
    invalid = dict.fromkeys(["2024/25", "0999", "24", "2024\n", "２０２４", ""])
    assert_expression_results(
        spark, text.season_id("x"), {"2024": "2024", " 2025 ": "2025", **invalid}
    )


def test_parse_leading_year_uses_first_four_digits(spark):
    cases = {
        "c. 1892, rebuilt 1990": 1892,
        "12 May 1923": 1219,
        "'66": 66,
        "Present": None,
    }
    assert_expression_results(spark, text.parse_leading_year("x"), cases)


def test_parse_birth_year_requires_valid_date(spark):
    invalid = dict.fromkeys(
        ["1999-02-29", "1999-3-4", "1999", "0000-00-00", "unknown", None]
    )
    assert_expression_results(
        spark, text.parse_birth_year("x"), {"2000-02-29 00:00:00": 2000, **invalid}
    )


def test_date_and_week_start_use_utc(spark):
    late_sunday = utc("2024-03-03T23:59:59.999999")
    before_epoch = utc("1969-12-31T23:59:59.500")
    date_cases = {late_sunday: date(2024, 3, 3), before_epoch: date(1969, 12, 31)}
    assert_expression_results(spark, dates.utc_date("x"), date_cases, "timestamp")
    week_cases = {late_sunday: date(2024, 2, 26), utc("2024-03-04"): date(2024, 3, 4)}
    assert_expression_results(spark, dates.utc_week_start("x"), week_cases, "timestamp")


def test_date_to_season_returns_null_for_july(spark):
    cases = {
        date(2024, 6, 30): "2023",
        date(2024, 7, 1): None,
        date(2024, 8, 1): "2024",
    }
    assert_expression_results(spark, dates.date_to_season("x"), cases, "date")


def test_season_label(spark):
    assert_expression_results(
        spark, dates.season_label("x"), {"2023": "2023/24", "1999": "1999/00"}
    )


def test_mean_age_rounds_half_to_even(spark):
    cases = {503: "25.2", 505: "25.2", 507: "25.4", 509: "25.4", 513: "25.6"}
    input_df = create_df(
        spark, "total bigint, n bigint", [(0, 0), *((total, 20) for total in cases)]
    )
    means = dict(rows(input_df.select("total", football.mean_age("total", "n"))))
    assert means == {0: None} | {total: Decimal(mean) for total, mean in cases.items()}
