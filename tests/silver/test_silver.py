import json

import pytest

from tests.helpers import assert_matches_sql, document, create_df, raw_match, rows, utc
from touchline import tables as t
from touchline.silver import queries
from touchline.silver.matches import (
    MATCH_RULES,
    match_documents,
    merge_matches,
    get_played_matches,
)
from touchline.silver.stadiums import merge_stadiums


@pytest.mark.parametrize(
    "query",
    [
        queries.canonical_team_names,
        queries.match_documents,
        queries.stadium_records,
        queries.silver_seasons,
        queries.silver_teams,
        queries.silver_name_xref,
        queries.silver_market_values,
        queries.silver_stadium_history,
        queries.silver_matches,
        queries.silver_rejects,
        queries.silver_teams_extend,
        queries.silver_market_values_upsert,
        queries.silver_stadiums_upsert,
        queries.silver_matches_upsert,
    ],
)
def test_query_matches_reference_sql(query, data_dir, result):
    assert_matches_sql(result, data_dir, query.__name__)


def documents(spark, *raw_rows):
    return match_documents(create_df(spark, t.RAW_MATCHES.schema, raw_rows))


def test_uses_latest_version_without_falling_back_to_older_ones(spark):
    invalid_row = raw_match(6, document(3, "A FC", "A.F.C. A"), day="2024-10-01")
    versions = documents(
        spark,
        raw_match(9, document(1, goals=(1, 0))),
        raw_match(1, document(1, goals=(1, 1)), day="2024-10-01"),
        raw_match(2, document(1, goals=(1, 2)), day="2024-10-01"),
        raw_match(3, document(2)),
        raw_match(4, document(2, goals=(None, None)), day="2024-10-01"),
        raw_match(5, document(3)),
        invalid_row,
    )
    assert rows(get_played_matches(versions).select("match_id", "result")) == [(1, "A")]

    ((*rejection, raw_record),) = rows(MATCH_RULES.refused(versions))
    assert rejection == ["raw_matches", 6, invalid_row["run_id"], "same_team"]
    assert json.loads(raw_record) == invalid_row | {
        "ingested_at": "2024-10-01T00:00:00.000000Z"
    }


def test_rescheduled_match_keeps_date_and_updates_slug(spark):
    existing = get_played_matches(documents(spark, raw_match(1, document(1))))
    rescheduled = document(1, goals=(2, 2), date="2024-09-08T23:30:00-05:00")
    merged = merge_matches(
        existing, get_played_matches(documents(spark, raw_match(2, rescheduled)))
    )
    assert rows(merged.select("match_date", "result", "match_slug")) == [
        (utc("2024-09-01T15:00"), "D", "2024-09-09_HOM_AWY")
    ]


def test_stadium_reopens_when_its_successor_closes(spark):
    schema = "team string, stadium_name string, capacity int, opened_date int, closed_date int"
    existing = [
        ("a", "old", 1, 1900, 2000, True),
        ("a", "new", 1, 2000, None, False),
        ("b", "no longer listed", 1, 1900, 2000, True),
    ]
    updates = [("a", "old", None, 1900, None), ("a", "new", 1, 2000, 2010)]
    merged = merge_stadiums(
        create_df(spark, f"{schema}, auto_closed boolean", existing),
        create_df(spark, schema, updates),
    )
    assert rows(merged) == [(*updates[1], False), (*updates[0], False), existing[2]]
