import pytest

from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    brute_force_similar_pairs,
    create_df,
    rows,
    fetch_crosscheck_records,
)
from touchline.linking import queries
from touchline.linking.model import normalize_name
from touchline.models.registry import ModelStore


def get_unlinked_and_feed_names(data_dir):
    xref = fetch_crosscheck_records(data_dir, "silver_name_xref")
    feed_names = {
        row["canonical_name"] for row in xref if row["source_system"] == "api"
    }
    return {row["canonical_name"] for row in xref} - feed_names, feed_names


@pytest.mark.parametrize(
    "query",
    [
        queries.team_alias_groups,
        queries.recovered_market_values,
    ],
)
def test_matches_reference_sql(query, data_dir, result):
    assert_matches_sql(result, data_dir, query.__name__)


def test_similar_team_names_returns_all_pairs_within_two_edits(spark, data_dir):
    expected = brute_force_similar_pairs(
        *get_unlinked_and_feed_names(data_dir), limit=2
    )
    assert_same_rows(queries.similar_team_names(spark, data_dir), expected)


def test_normalize_name_removes_accents_and_punctuation(spark):
    spellings = ["zömu (old)", "zo\u0308mu\u00a0old", '"zomu", old']
    names_df = create_df(spark, "name string", [(spelling,) for spelling in spellings])
    assert set(rows(names_df.select(normalize_name("name")))) == {("zomu old",)}


def test_link_model_precision_and_recall_on_held_out_aliases(
    spark, medium_dir, tmp_path
):
    links = rows(queries.name_link_model(spark, medium_dir, str(tmp_path)))
    unlinked_names, feed_names = get_unlinked_and_feed_names(medium_dir)

    assert [link[0] for link in links] == sorted(unlinked_names)
    predictions = [
        (target, probability) for _, target, probability, *_ in links if target
    ]
    assert len(predictions) > 0.7 * len(unlinked_names)
    assert all(
        target in feed_names and 0 < probability < 1
        for target, probability in predictions
    )
    assert {link[1:] for link in links if not link[1]} == {(None, None, False, False)}
    metrics = ModelStore(spark, str(tmp_path)).scores()
    assert metrics["held_out_names"] >= 10
    assert metrics["precision"] >= 0.9 and metrics["recall"] >= 0.6
