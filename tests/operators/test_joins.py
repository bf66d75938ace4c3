from tests.helpers import get_executed_plan, create_df, rows, settings
from touchline.operators.joins import join_roles, skew_join

# Disable broadcast joins and lower the AQE thresholds so a small dataset triggers skew handling.
SKEW_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


def test_skew_join_splits_hot_key_between_aggregations_on_join_key(spark):
    facts_df = spark.range(0, 40_000, 1, 8).selectExpr(
        "IF(id % 10 > 0, 0, id) AS key", "id"
    )
    counts_df = facts_df.groupBy("key").count()

    def sum_by_key(joined_df):
        return joined_df.groupBy("key").sum("id", "count")

    with settings(spark, SKEW_JOIN_CONF):
        baseline_df = sum_by_key(facts_df.join(counts_df, "key", "left"))
        skew_join_df = sum_by_key(skew_join(facts_df, counts_df, ["key"]))
        assert "skew=true" not in get_executed_plan(baseline_df)
        assert "skew=true" in get_executed_plan(skew_join_df)
        assert rows(skew_join_df) == rows(baseline_df)


def test_join_roles_keeps_unmatched_facts(spark):
    fixtures = [(1, "a", "b"), (2, "a", None)]
    sizes = [(1, "a", 5), (1, "b", 6), (2, None, 7)]
    facts_df = create_df(
        spark, "year int, home_team string, away_team string", fixtures
    )
    teams_df = create_df(spark, "year int, team string, size int", sizes)
    joined_df = join_roles(facts_df, teams_df, "team", ["home", "away"], ["year"])
    assert rows(joined_df.select("year", "home_size", "away_size")) == [
        (1, 5, 6),
        (2, None, None),
    ]
