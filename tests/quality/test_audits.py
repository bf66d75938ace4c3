from bisect import bisect_left, bisect_right

import pytest

from tests.helpers import (
    assert_matches_sql,
    connect_duckdb,
    rows,
    fetch_crosscheck_records,
)
from touchline.quality import queries


@pytest.mark.usefixtures("as_if_large")
def test_match_revisions_handles_heavily_duplicated_match(spark, odd_dir):
    assert_matches_sql(
        queries.match_revisions(spark, odd_dir), odd_dir, "match_revisions"
    )


def test_approx_profile_is_close_to_exact_counts(spark, data_dir):
    exact = {
        (e["scope"], e["run_id"]): e
        for e in fetch_crosscheck_records(data_dir, "exact_bronze_profile")
    }
    estimates = rows(queries.approx_bronze_profile(spark, data_dir))
    assert [row[:2] for row in estimates] == sorted(exact)
    for scope, run_id, row_count, matches, teams in estimates:
        expected = exact[scope, run_id]
        assert row_count == expected["row_count"]
        assert (matches, teams) == pytest.approx(
            (expected["matches"], expected["teams"]), rel=0.05, abs=2
        )


def test_approx_quantiles_are_within_rank_tolerance(spark, data_dir):
    groups = connect_duckdb(data_dir).execute(
        """SELECT year(valuation_date), coalesce(field_position, 'Unknown'),
               list_sort(list(market_value_in_eur))
           FROM player_valuations LEFT JOIN players USING (player_id)
           WHERE valuation_date IS NOT NULL AND market_value_in_eur IS NOT NULL
           GROUP BY 1, 2 ORDER BY 1, 2"""
    )
    estimates = rows(queries.approx_value_quantiles(spark, data_dir))
    for (*group_key, values), estimate in zip(
        groups.fetchall(), estimates, strict=True
    ):
        assert estimate[:3] == (*group_key, len(values))
        for quantile, value in zip((0.5, 0.9, 0.99), estimate[3:]):
            assert value in values
            assert bisect_left(values, value) <= (quantile + 0.002) * len(values) + 1
            assert bisect_right(values, value) >= (quantile - 0.002) * len(values) - 1
