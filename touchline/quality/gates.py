"""Data quality checks run between layers: 6 for bronze, 11 for silver, 14 for gold.

Each gate returns a DataFrame of *issues*: ``check_name``, ``subject``, ``found`` and ``error_msg``.
A layer passes if there are none.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline import tables as t
from touchline.config import LeagueRules
from touchline.functions.football import match_result
from touchline.operators.frames import union_all
from touchline.operators.joins import join_roles, skew_join
from touchline.silver.seasons import latest_season_id
from touchline.store.table import Table, TableReader

_MAX_EXAMPLES = 5

# The latest season is assumed to be in progress, so its schedule may be incomplete.
_IS_SEASON_FINISHED = "season_id < newest"


class GateFailure(RuntimeError):
    """Raised when an enforced quality gate finds issues."""

    def __init__(self, layer: str, count: int, examples: Sequence[str]) -> None:
        super().__init__(
            "\n  - ".join([f"The {layer} gate found {count} issue(s):", *examples])
        )
        self.layer = layer
        self.count = count
        self.examples = list(examples)


def enforce(layer: str, issues_df: DataFrame) -> None:
    """Raise ``GateFailure`` with the first five messages if ``issues_df`` is not empty."""
    examples = (
        issues_df.orderBy("check_name", "subject")
        .select("error_msg")
        .take(_MAX_EXAMPLES)
    )
    if examples:
        count = len(examples) if len(examples) < _MAX_EXAMPLES else issues_df.count()
        raise GateFailure(layer, count, [row.error_msg for row in examples])


@dataclass(frozen=True)
class Check:
    """A row-level check. ``fails_if``, ``subject`` and ``found`` are SQL expressions.

    ``message`` may use the {subject} and {found} placeholders.
    """

    name: str
    fails_if: str
    message: str
    subject: Sequence[str] = ()
    found: str = "0"

    def issue(self) -> str:
        """Return SQL that evaluates to an issue struct, or null if the row passes."""
        subject_args = "".join(f", string({expr})" for expr in self.subject)
        template = self.message.format(subject="%1$s", found="%2$s")
        return f"""IF({self.fails_if}, struct(
            '{self.name}' AS check_name,
            concat_ws('|'{subject_args}) AS subject,
            bigint({self.found}) AS found,
            format_string('{template}', concat_ws(', '{subject_args}), {self.found}) AS error_msg
        ), NULL)"""


def _run_checks(df: DataFrame, *checks: Check) -> DataFrame:
    """Run ``checks`` in a single pass over ``df`` and return the issues."""
    failed_df = df.filter(" OR ".join(f"({check.fails_if})" for check in checks))
    issues_sql = ", ".join(check.issue() for check in checks)
    return failed_df.selectExpr(f"inline(array({issues_sql}))").filter(
        "check_name IS NOT NULL"
    )


def _check_not_empty(df: DataFrame, table: Table) -> DataFrame:
    check = Check(
        f"{table.name}_empty", "count = 0", f"The table {table.name} has no rows"
    )
    return _run_checks(df.groupBy().count(), check)


def _check_unique(df: DataFrame, key: str, name: str, message: str) -> DataFrame:
    return _run_checks(
        df.groupBy(key).count(), Check(name, "count > 1", message, [key], "count")
    )


# (table, empty-table check name, invalid-row check name, invalid-row predicate, description)
_BRONZE_CHECKS = (
    (t.RAW_MATCHES, "matches_empty", "null_payloads", "payload IS NULL", "no payload"),
    (
        t.RAW_CLUB_VALUES,
        "values_empty",
        "null_team_names",
        "raw_team_name IS NULL",
        "no team",
    ),
    (
        t.RAW_STADIUMS,
        "stadiums_empty",
        "na_clubs",
        "raw_wiki_club ILIKE '%n/a%'",
        "n/a as club",
    ),
)


def run_bronze_checks(bronze: TableReader) -> DataFrame:
    """Return all six check results with a ``passed`` flag, scanning each table once."""
    return union_all(
        bronze.read(table)
        .selectExpr("count(*) AS total", f"count_if({is_invalid}) AS invalid")
        .selectExpr(f"""stack(2,
                '{empty_check}', total, total > 0, '{table.name} is empty',
                '{invalid_check}', invalid, invalid = 0,
                concat(invalid, ' row(s) of {table.name} have {description}')
            ) AS (check_name, found, passed, error_msg)""")
        for table, empty_check, invalid_check, is_invalid, description in _BRONZE_CHECKS
    )


def find_bronze_issues(bronze: TableReader) -> DataFrame:
    """Return the failed bronze checks."""
    failed_df = run_bronze_checks(bronze).filter("NOT passed")
    return failed_df.selectExpr("check_name", "'' AS subject", "found", "error_msg")


def silver_issues(silver: TableReader, rules: LeagueRules = LeagueRules()) -> DataFrame:
    """Return all data quality issues in the silver layer."""
    return union_all(
        [
            *_find_team_issues(silver),
            *_find_match_issues(silver),
            _find_season_issues(silver, rules),
        ]
    )


def _find_team_issues(silver: TableReader) -> list[DataFrame]:
    teams_df = silver.read(t.TEAMS)
    xref_df = skew_join(silver.read(t.TEAM_NAME_XREF), teams_df, ["canonical_name"])
    unlinked_check = Check(
        "unlinked_spelling",
        "team_id IS NULL",
        "The spelling {subject} leads to no team",
        ["source_system", "source_name"],
    )
    active_stadiums_df = silver.read(t.STADIUM_HISTORY).filter("closed_date IS NULL")
    multiple_active_check = Check(
        "active_stadiums",
        "count > 1",
        "{subject} has {found} grounds without a closing year",
        ["display_name"],
        found="count",
    )
    return [
        _check_not_empty(teams_df, t.TEAMS),
        _run_checks(xref_df, unlinked_check),
        _run_checks(
            active_stadiums_df.groupBy("team_id").count().join(teams_df, "team_id"),
            multiple_active_check,
        ),
    ]


def _find_match_issues(silver: TableReader) -> list[DataFrame]:
    matches_df = silver.read(t.MATCHES)
    known_teams_df = silver.read(t.TEAMS).selectExpr("team_id", "true AS known")
    return [
        _check_unique(
            matches_df, "match_id", "repeated_match", "Match {subject} has {found} rows"
        ),
        _run_checks(
            join_roles(matches_df, known_teams_df, "team_id", ["home", "away"]),
            Check(
                "unknown_team",
                "home_known IS NULL OR away_known IS NULL",
                "Match {subject} names a team that does not exist",
                ["match_id"],
            ),
            Check(
                "same_team",
                "home_team_id = away_team_id",
                "Match {subject} has one team on both sides",
                ["match_id"],
            ),
        ),
    ]


def _season_counts(silver: TableReader, max_value: int) -> DataFrame:
    """Count matches and market values per league season, per season, and overall."""
    matches_df = silver.read(t.MATCHES).withColumn(
        "due", match_result("home_goals", "away_goals")
    )
    match_counts_df = matches_df.groupBy("season_id", "competition").agg(
        F.expr("count(*) AS matches"),
        F.expr("count_if(least(home_goals, away_goals) < 0) AS negative"),
        F.expr("count_if(result != due) AS contradictory"),
    )
    values_df = silver.read(t.TEAM_MARKET_VALUES)
    value_counts_df = values_df.groupBy("season_id").agg(
        F.expr("count(*) AS valuations"),
        F.expr(
            f"count_if(market_value_eur NOT BETWEEN 1 AND {max_value}) AS implausible"
        ),
    )
    count_cols = ("matches", "negative", "contradictory", "valuations", "implausible")
    return (
        match_counts_df.unionByName(value_counts_df, allowMissingColumns=True)
        .unionByName(
            silver.read(t.SEASONS).select("season_id"), allowMissingColumns=True
        )
        .rollup("season_id", "competition")
        .agg(
            F.expr(
                "array('league', 'season', 'all')[bit_count(grouping_id())] AS level"
            ),
            *(F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in count_cols),
        )
    )


def _find_season_issues(silver: TableReader, rules: LeagueRules) -> DataFrame:
    expected_matches = rules.matches_per_season
    max_value = rules.max_market_value
    return _run_checks(
        _season_counts(silver, max_value).withColumn(
            "newest", latest_season_id(silver.read(t.SEASONS))
        ),
        Check(
            "match_count",
            f"""CASE level
                WHEN 'league' THEN matches > {expected_matches} OR matches NOT IN (0, {expected_matches}) AND {_IS_SEASON_FINISHED}
                WHEN 'season' THEN matches = 0 END""",
            f"Season {{subject}} has {{found}} matches; a full one has {expected_matches}",
            ["competition", "season_id"],
            found="matches",
        ),
        Check(
            "missing_valuations",
            "level = 'season' AND valuations = 0",
            "Season {subject} has no market values",
            ["season_id"],
        ),
        Check(
            "value_range",
            "level = 'all' AND implausible > 0",
            f"{{found}} market value(s) lie outside 1 to {max_value}",
            found="implausible",
        ),
        Check(
            "negative_goals",
            "level = 'all' AND negative > 0",
            "{found} match(es) have a score below zero",
            found="negative",
        ),
        Check(
            "wrong_result",
            "level = 'all' AND contradictory > 0",
            "{found} match(es) have a result that contradicts their goals",
            found="contradictory",
        ),
    )


def gold_issues(gold: TableReader, rules: LeagueRules = LeagueRules()) -> DataFrame:
    """Return all data quality issues in the gold star schema."""
    return union_all(
        [
            *_find_dimension_issues(gold),
            *_find_fact_issues(gold),
            *_find_league_table_issues(gold, rules),
        ]
    )


def _find_dimension_issues(gold: TableReader) -> list[DataFrame]:
    teams_df = gold.read(t.DIM_TEAM)
    seasons_df = gold.read(t.DIM_SEASON)
    current_stadiums_df = gold.read(t.DIM_STADIUM).filter("is_current")
    return [
        *(
            _check_not_empty(gold.read(table), table)
            for table in (t.DIM_TEAM, t.DIM_SEASON, t.DIM_DATE)
        ),
        _check_unique(
            teams_df, "team_id", "repeated_team", "Team {subject} has {found} rows"
        ),
        _check_unique(
            seasons_df,
            "season_id",
            "repeated_season",
            "Season {subject} has {found} rows",
        ),
        _check_unique(
            current_stadiums_df,
            "team_name",
            "current_stadiums",
            "{subject} has {found} current grounds",
        ),
    ]


def _find_fact_issues(gold: TableReader) -> list[DataFrame]:
    facts_df = joined_df = gold.read(t.FCT_MATCH)
    checks = []
    for column in ("home_team_key", "away_team_key", "season_key", "date_key"):
        dimension, key = t.FCT_MATCH.foreign_keys[column]
        dim_keys_df = gold.read(dimension).selectExpr(
            f"{key} AS {column}", f"true AS has_{column}"
        )
        joined_df = skew_join(joined_df, dim_keys_df, [column])
        message = f"The {column} of match {{subject}} is not in {dimension.name}"
        checks += [
            Check(f"unknown_{column}", f"has_{column} IS NULL", message, ["match_id"])
        ]
    return [
        _check_unique(
            facts_df, "match_id", "repeated_match", "Match {subject} has {found} rows"
        ),
        _run_checks(joined_df, *checks),
    ]


def _find_league_table_issues(gold: TableReader, rules: LeagueRules) -> list[DataFrame]:
    seasons_df = gold.read(t.DIM_SEASON)
    group_cols = ["competition", "season_label"]
    # Safe to broadcast: seasons are four-digit years, so there are at most 9000 rows.
    labels_df = F.broadcast(seasons_df.select("season_key", "season_label"))
    standings_df = gold.read(t.FCT_TEAM_SEASON).join(labels_df, "season_key")
    league_stats_df = standings_df.groupBy(*group_cols).agg(
        F.expr("count(*) AS teams"),
        F.expr("min(league_position) AS best"),
        F.expr("max(league_position) AS worst"),
    )
    team_standings_df = skew_join(
        standings_df, gold.read(t.DIM_TEAM), ["team_key"], "inner"
    )
    return [
        _run_checks(
            league_stats_df,
            Check(
                "team_count",
                f"teams != {rules.teams}",
                f"The table of {{subject}} has {{found}} teams instead of {rules.teams}",
                group_cols,
                found="teams",
            ),
            Check(
                "positions",
                f"best != 1 OR worst > {rules.teams}",
                f"The positions of {{subject}} end at {{found}}; expected are 1 to {rules.teams}",
                group_cols,
                found="worst",
            ),
        ),
        _run_checks(
            team_standings_df.withColumn("newest", latest_season_id(seasons_df)),
            Check(
                "matches_played",
                f"matches_played != {rules.matches_per_team} AND {_IS_SEASON_FINISHED}",
                f"{{subject}} has {{found}} matches instead of {rules.matches_per_team}",
                [*group_cols, "display_name"],
                found="matches_played",
            ),
        ),
    ]
