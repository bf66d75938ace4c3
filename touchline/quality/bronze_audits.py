"""Audits of the data ingested into the append-only bronze layer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.operators.joins import skew_join
from touchline.operators.ordered import collapse_runs
from touchline.scratch import checkpoint, stage
from touchline.silver.matches import MATCH_RULES, with_result_and_slug
from touchline.silver.records import INGEST_ORDER, RecordRules

_INGEST_ORDER_STRUCT = f"struct({', '.join(INGEST_ORDER)})"

# Maps each result code to the feed's winner value.
_RESULT_TO_WINNER = "map('H', 'HOME_TEAM', 'D', 'DRAW', 'A', 'AWAY_TEAM')"

# 2^14 registers give a standard error of 0.8 percent, in 16 KB per sketch.
_SKETCH_BITS = 14


def run_lineage(records: DataFrame, rules: RecordRules) -> DataFrame:
    """Count each ingest run's rows, new keys, and keys for which it has the latest record."""
    # One scan feeds two grouping sets: by run for row counts, and by key for first and last run.
    grouped_df = (
        records.selectExpr(
            "*", f"IF({rules.has_key}, struct({', '.join(rules.key)}), NULL) AS key"
        )
        .withColumn("run", F.col("run_id"))
        .groupingSets([["run"], ["key"]], "run", "key")
        .agg(
            F.expr("count(*) AS row_count"),
            F.expr(f"count_if(NOT ({rules.has_key})) AS keyless_rows"),
            F.expr("min(ingested_at) AS ingested_at"),
            F.expr(f"min_by(run_id, {_INGEST_ORDER_STRUCT}) AS first_run"),
            F.expr(f"max_by(run_id, {_INGEST_ORDER_STRUCT}) AS last_run"),
        )
    )
    attribution_sql = """
        explode(CASE WHEN run IS NOT NULL THEN map('rows', run)
                     WHEN key IS NOT NULL THEN map('new', first_run, 'latest', last_run) END)
        AS (credit, run_id)
    """
    return (
        grouped_df.selectExpr(
            f"'{rules.source.name}' AS source_table", "*", attribution_sql
        )
        .groupBy("source_table", "run_id")
        .agg(
            F.expr("min(ingested_at) FILTER (WHERE credit = 'rows') AS ingested_at"),
            F.expr("sum(row_count) FILTER (WHERE credit = 'rows') AS row_count"),
            F.expr("sum(keyless_rows) FILTER (WHERE credit = 'rows') AS keyless_rows"),
            F.expr("count_if(credit = 'new') AS new_keys"),
            F.expr("count_if(credit = 'latest') AS latest_keys"),
        )
    )


def reconciliation(records: DataFrame, rules: RecordRules) -> DataFrame:
    """Count bronze rows by outcome. ``bronze_rows`` is the sum of the five columns after it."""
    outcome_sql = (
        f"CASE WHEN NOT ({rules.has_key}) THEN 'keyless' WHEN {rules.is_sound} THEN 'loaded' "
        "WHEN fault IS NULL THEN 'skipped' ELSE 'refused' END"
    )
    return (
        records.groupBy(*rules.key)
        .agg(
            F.expr("count(*) AS copies"),
            F.expr(f"max_by({outcome_sql}, {_INGEST_ORDER_STRUCT}) AS fate"),
        )
        .selectExpr(
            f"'{rules.source.name}' AS source_table",
            "coalesce(sum(copies), 0) AS bronze_rows",
            "coalesce(sum(copies) FILTER (WHERE fate = 'keyless'), 0) AS keyless",
            "coalesce(sum(copies - 1) FILTER (WHERE fate != 'keyless'), 0) AS superseded",
            *(
                f"count_if(fate = '{outcome}') AS {outcome}"
                for outcome in ("skipped", "refused", "loaded")
            ),
        )
    )


def find_team_code_collisions(documents_df: DataFrame) -> DataFrame:
    """Return teams that share a three-letter code within a competition and season.

    These collisions can give two different matches the same slug.
    """
    code_key = ["competition", "season_id", "tla"]
    unpivot_sql = "stack(2, home_tla, home_team, away_tla, away_team) AS (tla, team)"
    team_codes_df = checkpoint(
        MATCH_RULES.accepted(documents_df)
        .selectExpr("competition", "season_id", unpivot_sql)
        .filter("tla IS NOT NULL")
        .groupBy(*code_key, "team")
        .agg(F.expr("count(*) AS matches"))
    )
    code_counts_df = team_codes_df.groupBy(*code_key).agg(
        F.expr("count(*) AS teams_sharing")
    )
    collisions_df = code_counts_df.filter("teams_sharing > 1")
    return skew_join(team_codes_df, collisions_df, code_key, "inner")


def key_conflicts(records: DataFrame, rules: RecordRules) -> DataFrame:
    """Return keys shared by several spellings of a team name, with the latest row's spelling."""
    team_col, key_part_col = rules.key
    spellings = records.filter(rules.has_key).groupBy(*rules.key, "spelling")
    spellings = spellings.agg(F.expr(f"max({_INGEST_ORDER_STRUCT}) AS last_seen"))
    conflicts_df = spellings.groupBy(*rules.key).count().filter("count > 1")
    return (
        skew_join(spellings, conflicts_df, rules.key, "left_semi")
        .groupBy(*rules.key)
        .agg(
            F.expr("sort_array(collect_list(spelling)) AS spellings"),
            F.expr("max_by(spelling, last_seen) AS winning_spelling"),
        )
        .selectExpr(
            f"'{rules.source.name}' AS source_table",
            team_col,
            f"{key_part_col} AS key_part",
            "spellings",
            "winning_spelling",
        )
    )


def find_winner_mismatches(documents_df: DataFrame) -> DataFrame:
    """Return matches whose latest document reports a winner inconsistent with the score."""
    return (
        with_result_and_slug(MATCH_RULES.accepted(documents_df))
        .filter(f"NOT reported_winner <=> {_RESULT_TO_WINNER}[result]")
        .selectExpr(
            "match_id", "id", "home_goals", "away_goals", "result", "reported_winner"
        )
    )


def match_revisions(documents_df: DataFrame) -> DataFrame:
    """Return the version history of each match's date, teams and score, with validity periods."""
    tracked_cols = ["match_date", "home_team", "away_team", "home_goals", "away_goals"]
    deliveries_df = documents_df.filter(MATCH_RULES.has_key).selectExpr(
        "match_id", *INGEST_ORDER, "run_id", *tracked_cols
    )
    aggregations = {
        "run_id": f"min_by(run_id, {_INGEST_ORDER_STRUCT})",
        "valid_from": "min(ingested_at)",
        "deliveries": "count(*)",
    }
    versions_df = collapse_runs(
        stage(deliveries_df),
        ["match_id"],
        INGEST_ORDER,
        tracked_cols,
        aggregations,
        {"valid_to": "valid_from"},
    )
    return versions_df.selectExpr(
        "match_id",
        "int(run_no) AS version_no",
        *tracked_cols,
        "run_id",
        "valid_from",
        "valid_to",
        "deliveries",
    )


def profile_bronze(documents_df: DataFrame) -> DataFrame:
    """Return row counts and approximate distinct match and team counts, per run and overall."""

    def build_sketch_sql(expr: str) -> str:
        return f"hll_sketch_agg({expr}, {_SKETCH_BITS})"

    # Hash the names first, because HLL sketches ignore empty strings.
    home_sketch, away_sketch = (
        build_sketch_sql(f"nvl2({c}, xxhash64({c}), NULL)")
        for c in ("home_team", "away_team")
    )
    per_run_df = checkpoint(
        documents_df.groupBy("run_id").agg(
            F.expr("count(*) AS row_count"),
            F.expr(f"{build_sketch_sql('match_id')} AS matches"),
            F.expr(f"hll_union({home_sketch}, {away_sketch}) AS teams"),
        )
    )
    overall_df = per_run_df.selectExpr(
        "'all' AS scope",
        "'' AS run_id",
        "coalesce(sum(row_count), 0) AS row_count",
        "hll_union_agg(matches) AS matches",
        "hll_union_agg(teams) AS teams",
    )
    return overall_df.unionByName(
        per_run_df.selectExpr("'run' AS scope", "*")
    ).selectExpr(
        "scope",
        "run_id",
        "row_count",
        "hll_sketch_estimate(matches) AS approx_matches",
        "hll_sketch_estimate(teams) AS approx_teams",
    )
