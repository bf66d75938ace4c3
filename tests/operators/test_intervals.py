from itertools import combinations
from random import Random

from tests.helpers import assert_same_rows, create_df, rows
from touchline.operators.intervals import (
    Period,
    close_superseded,
    join_valid_period,
    find_overlapping_periods,
)

SCHEMA = "owner string, label string, since int, until int"
PERIOD = Period("owner", "label", "since", "until")


def test_close_superseded(spark):
    unchanged = [
        ("moved", "b", 1950, 1960),
        ("moved", "c", 2000, None),
        ("moved", "unknown start", None, None),
        ("twins", "a", 1990, None),
        ("twins", "b", 1990, None),
        ("came back", "a", 1900, None),
        ("came back", "b", 1950, 1960),
    ]
    periods_df = create_df(spark, SCHEMA, [("moved", "a", 1900, None), *unchanged])
    expected = [
        ("moved", "a", 1900, 1950, True),
        *((*period, False) for period in unchanged),
    ]
    assert_same_rows(close_superseded(periods_df, PERIOD), expected)


def test_join_valid_period_does_not_drop_or_duplicate_facts(spark):
    intervals = [("ever", None, 10), ("b", 20, None), ("a", 20, 30), ("c", 25, 26)]
    periods = [("x", *interval) for interval in intervals]
    expected = {9: "ever", 10: None, 19: None, 20: "a", 25: "c", 26: "a", 30: "b"}
    fact_rows = [("x", year) for year in expected] * 2 + [("y", 99)]
    facts_df = create_df(spark, "owner string, year int", fact_rows)
    joined_df = join_valid_period(
        facts_df, create_df(spark, SCHEMA, periods), PERIOD, "year"
    )
    assert_same_rows(
        joined_df.select("year", "label"), [*expected.items()] * 2 + [(99, None)]
    )


def test_find_overlapping_periods_matches_brute_force(spark):
    rng, years = Random(5), [None, *range(8)]
    periods = [("xxy"[n % 3], f"p{n:02d}", *rng.choices(years, k=2)) for n in range(60)]

    def get_covered_years(period):
        return set(range(period[2] or 0, 99 if period[3] is None else period[3]))

    expected = [
        (a[0], a[1], b[1], min(overlap), None if 98 in overlap else max(overlap) + 1)
        for a, b in combinations(periods, 2)
        if a[0] == b[0] and (overlap := get_covered_years(a) & get_covered_years(b))
    ]
    assert rows(
        find_overlapping_periods(create_df(spark, SCHEMA, periods), PERIOD)
    ) == sorted(expected)
