"""Weekly league standings and comparisons across data versions, seasons and squad values."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.dates import next_season, utc_week_start
from touchline.gold.standings import (
    LEAGUE_SEASON_KEYS,
    TEAM_SEASON_KEYS,
    aggregate_results,
    unpivot_team_results,
    with_positions,
    with_small_table_positions,
    with_derived_totals,
)
from touchline.operators.frames import union_all
from touchline.operators.joins import skew_join
from touchline.operators.ordered import apply_by_window_size, number_runs
from touchline.scratch import checkpoint


def compute_weekly_standings(matches: DataFrame) -> DataFrame:
    """Compute standings after each week a competition played, including teams without a match."""
    results = unpivot_team_results(
        matches.withColumn("week", utc_week_start("match_date"))
    )
    weekly_totals = checkpoint(
        with_derived_totals(aggregate_results(results, [*TEAM_SEASON_KEYS, "week"]))
    )
    partition_keys = [*LEAGUE_SEASON_KEYS, "week_start"]
    # A season's row count in weekly_totals bounds each week's standings, so use it to size windows.
    return apply_by_window_size(
        weekly_totals,
        LEAGUE_SEASON_KEYS,
        lambda small_df: with_small_table_positions(
            _compute_weekly_running_totals(small_df), partition_keys
        ),
        lambda large_df: with_positions(
            _compute_weekly_running_totals(large_df), partition_keys
        ),
    )


def _compute_weekly_running_totals(weekly_totals: DataFrame) -> DataFrame:
    """Compute each team's running totals, forward-filled over its competition's match weeks."""
    metrics = ("matches_played", "goal_difference", "total_points")
    # With one row per team and week, the number of weeks bounds both the array and the window.
    calendars = weekly_totals.groupBy(*LEAGUE_SEASON_KEYS).agg(
        F.expr("collect_set(week) AS weeks")
    )
    team_window = f"OVER (PARTITION BY {', '.join(TEAM_SEASON_KEYS)} ORDER BY week)"
    running_totals = weekly_totals.selectExpr(
        *TEAM_SEASON_KEYS,
        "week",
        f"lead(week) {team_window} AS next_week",
        *(f"sum({name}) {team_window} AS {name}" for name in metrics),
    )
    fill_weeks_expr = """
        IF(next_week = week + 7, array(week),
           filter(weeks, w -> w >= week AND (next_week IS NULL OR w < next_week)))
    """
    return skew_join(running_totals, calendars, LEAGUE_SEASON_KEYS).selectExpr(
        *LEAGUE_SEASON_KEYS,
        f"explode({fill_weeks_expr}) AS week_start",
        "team",
        *metrics,
    )


def diff_restated_standings(
    known: DataFrame, restated: DataFrame, cut_off: datetime
) -> DataFrame:
    """Return the standings rows as of ``cut_off`` that differ between two match data versions."""
    versions = {"known": known, "restated": restated}
    metrics = {
        "played": "matches_played",
        "points": "total_points",
        "position": "league_position",
    }
    matches = union_all(
        df.withColumn("version", F.lit(name)) for name, df in versions.items()
    )
    results = unpivot_team_results(matches.filter(F.col("match_date") < F.lit(cut_off)))
    totals = with_derived_totals(
        aggregate_results(results, ["version", *TEAM_SEASON_KEYS])
    )
    pivot_exprs = [
        F.expr(
            f"max({column}) FILTER (WHERE version = '{version}') AS {version}_{metric}"
        )
        for version in versions
        for metric, column in metrics.items()
    ]
    return (
        with_positions(totals, ["version", *LEAGUE_SEASON_KEYS])
        .groupBy(*TEAM_SEASON_KEYS)
        .agg(*pivot_exprs)
        .filter(
            " OR ".join(
                f"NOT known_{metric} <=> restated_{metric}" for metric in metrics
            )
        )
    )


def compare_consecutive_seasons(team_seasons: DataFrame) -> DataFrame:
    """Label each competition's teams as joined, left or stayed, with season-over-season deltas."""
    delta_columns = {
        "points_change": "total_points",
        "position_change": "league_position",
        "value_change": "market_value_eur",
    }
    current = checkpoint(
        team_seasons.selectExpr(
            *TEAM_SEASON_KEYS, f"struct({', '.join(delta_columns.values())}) AS later"
        )
    )
    previous = current.withColumn("season_id", next_season("season_id")).toDF(
        *TEAM_SEASON_KEYS, "earlier"
    )
    current_keys, previous_keys = (
        df.select(*LEAGUE_SEASON_KEYS).distinct() for df in (current, previous)
    )
    comparable_seasons = current_keys.intersect(previous_keys)
    joined = current.join(previous, list(TEAM_SEASON_KEYS), "full")
    return skew_join(
        joined, comparable_seasons, LEAGUE_SEASON_KEYS, "left_semi"
    ).selectExpr(
        *TEAM_SEASON_KEYS,
        "CASE WHEN earlier IS NULL THEN 'joined' WHEN later IS NULL THEN 'left' ELSE 'stayed' END "
        "AS status",
        *(
            f"later.{metric} - earlier.{metric} AS {name}"
            for name, metric in delta_columns.items()
        ),
    )


def compare_position_to_value_rank(team_seasons: DataFrame) -> DataFrame:
    """Compare league position to squad value rank for each team with a known market value."""
    valued_teams = team_seasons.filter("market_value_eur IS NOT NULL").selectExpr(
        *TEAM_SEASON_KEYS, "market_value_eur", "league_position", "total_points"
    )
    valued_teams = checkpoint(valued_teams)
    rank_columns = {"value_rank": ["market_value_eur"]}
    ranked = number_runs(
        valued_teams, LEAGUE_SEASON_KEYS, [F.desc("market_value_eur")], rank_columns
    )
    leagues = valued_teams.groupBy(*LEAGUE_SEASON_KEYS).agg(
        F.expr("double(sum(CAST(market_value_eur AS decimal(28,0)))) AS league_value")
    )
    return skew_join(ranked, leagues, LEAGUE_SEASON_KEYS).selectExpr(
        *TEAM_SEASON_KEYS,
        "market_value_eur",
        "league_position",
        "int(value_rank) AS value_rank",
        "int(value_rank) - league_position AS places_gained",
        "market_value_eur / league_value AS value_share",
        "try_divide(market_value_eur, total_points) AS eur_per_point",
    )
