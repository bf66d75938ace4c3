import pytest

from tests.helpers import get_executed_plan, create_df, rows
from touchline.operators.latest import latest_per_key, top_per_key
from touchline.operators.merge import insert_if_absent, label_changes, upsert

TARGET_SCHEMA = "key int, fixed string, score int, id int"
SOURCE_SCHEMA = "key int, fixed string, score int"


def test_latest_per_key_breaks_ties_in_order_with_nulls_lowest(spark):
    versions = [
        (1, 1, 9, "old"),
        (1, 2, None, "blank"),
        (1, 2, 0, "new"),
        (2, None, None, "only"),
    ]
    input_df = create_df(spark, "key int, day int, value int, note string", versions)
    assert rows(latest_per_key(input_df, ["key"], ["day", "value"])) == versions[2:]


def test_top_per_key_limits_before_the_shuffle(spark):
    top_df = top_per_key(
        spark.range(100).selectExpr("id > 9 AS key", "id"), ["key"], ["id"], 2, "n"
    )
    assert rows(top_df) == [(False, 0, 1), (False, 1, 2), (True, 10, 1), (True, 11, 2)]
    assert "row_number(), 2, Partial" in get_executed_plan(top_df)


def test_insert_if_absent_keeps_existing_rows_and_deduplicates_source(spark):
    target_df = create_df(spark, TARGET_SCHEMA, [(1, "kept", 0, 10)])
    source_df = create_df(
        spark, SOURCE_SCHEMA, [(1, "other", 5), (2, "new", 6), (2, "new", 6)]
    )
    merged_df = insert_if_absent(target_df, source_df, ["key"])
    assert rows(merged_df) == [(1, "kept", 0, 10), (2, "new", 6, None)]


def test_upsert_overwrites_only_the_listed_columns(spark):
    target_df = create_df(
        spark, TARGET_SCHEMA, [(1, "a", 1, 10), (2, None, 2, 20), (3, "c", 3, 30)]
    )
    source_df = create_df(
        spark, SOURCE_SCHEMA, [(1, "moved", None), (2, "moved", 2), (4, "d", 4)]
    )
    merged_df = upsert(target_df, source_df, ["key"], ["score"])

    assert rows(label_changes(target_df, merged_df, ["key"], ["score"])) == [
        (1, "a", None, 10, "updated"),
        (2, None, 2, 20, "unchanged"),
        (3, "c", 3, 30, "unchanged"),
        (4, "d", 4, None, "inserted"),
    ]
    assert rows(upsert(merged_df, source_df, ["key"], ["score"])) == rows(merged_df)


@pytest.mark.parametrize("stored_rows", [[], [(7, "a", 0, 1)]])
def test_upsert_rejects_duplicate_source_keys(spark, stored_rows):
    source_df = create_df(spark, SOURCE_SCHEMA, [(7, "a", 1), (7, "a", 1), (8, "b", 2)])
    with pytest.raises(Exception, match='Upsert refused: several rows for {"key":7}'):
        upsert(
            create_df(spark, TARGET_SCHEMA, stored_rows), source_df, ["key"], ["score"]
        ).count()
