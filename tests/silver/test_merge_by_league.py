from tests.helpers import document, create_df, raw_match, rows, get_shuffled_columns
from touchline import tables as t
from touchline.operators import bundles
from touchline.scratch import stage
from touchline.silver.matches import (
    match_documents,
    merge_by_league,
    merge_matches,
    get_played_matches,
)


def test_deduplicates_match_versions_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(bundles, "_WHOLE_GROUP_ROWS", 8)
    monkeypatch.setattr(bundles, "_PIECE_ROWS", 4)
    raw_rows = [
        *(raw_match(n, document(n, f"H{n}")) for n in range(1, 21)),
        raw_match(21, document(1, "H1", goals=(0, 2)), "2024-10-01", season="2023"),
        raw_match(
            22, document(2, "C", goals=(None, None)), "2024-10-01", season="2023"
        ),
        *(raw_match(n, document(3, "H3", goals=(n, 0))) for n in range(23, 40)),
        raw_match(40, "{}"),
    ]
    documents = stage(match_documents(create_df(spark, t.RAW_MATCHES.schema, raw_rows)))
    empty_target = t.MATCHES.empty(spark).drop("home_team_id", "away_team_id")
    populated_target = stage(get_played_matches(documents.filter("id <= 5")))

    for target, expected_count in ((populated_target, 20), (empty_target, 19)):
        merged, _ = merge_by_league(target, documents)
        expected = rows(merge_matches(target, get_played_matches(documents)))
        assert (
            rows(merged.drop("_bundle")) == expected and len(expected) == expected_count
        )

    bundle_counts = merged.groupBy("_bundle").count()
    assert len(get_shuffled_columns(bundle_counts)) == len(get_shuffled_columns(merged))
