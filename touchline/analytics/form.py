"""Team streaks and form. Friendlies are too heavily skewed toward one team for a plain window."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions.dates import next_season
from touchline.gold.standings import unpivot_team_results
from touchline.operators.joins import skew_join
from touchline.operators.latest import top_per_key
from touchline.operators.ordered import number_runs, with_trailing_aggregates
from touchline.scratch import checkpoint

FORM_WINDOW_SIZE = 5

_TEAM_KEYS = ("competition", "team")
_MATCH_ORDER = ("match_date", "match_id")


def compute_team_streaks(matches: DataFrame) -> DataFrame:
    """Compute each team's longest winning, unbeaten and losing streaks, current streak and form."""
    results = checkpoint(
        unpivot_team_results(matches).select(*_TEAM_KEYS, *_MATCH_ORDER, "outcome")
    )
    # Each same-outcome streak (run_no) is nested within one losing or unbeaten streak (spell_no).
    streak_exprs = {"run_no": ["outcome"], "spell_no": ["outcome = 'L'"]}
    streaks = (
        number_runs(results, _TEAM_KEYS, _MATCH_ORDER, streak_exprs)
        .groupBy(*_TEAM_KEYS, "spell_no", "run_no", "outcome")
        .agg(F.expr("count(*) AS length"))
        .groupBy(*_TEAM_KEYS, "spell_no")
        .agg(
            F.expr("max(IF(outcome = 'W', length, 0)) AS winning"),
            F.expr("sum(IF(outcome = 'L', 0, length)) AS unbeaten"),
            F.expr("max(IF(outcome = 'L', length, 0)) AS losing"),
            F.expr("max_by(length, run_no) AS last_run"),
        )
        .groupBy(*_TEAM_KEYS)
        .agg(
            F.expr("max(winning) AS longest_winning"),
            F.expr("max(unbeaten) AS longest_unbeaten"),
            F.expr("max(losing) AS longest_losing"),
            F.expr("max_by(last_run, spell_no) AS current_run"),
        )
    )
    oldest_first = "sort_array(collect_list(struct(age, outcome)), false)"
    form = (
        top_per_key(
            results,
            _TEAM_KEYS,
            ["match_date DESC", "match_id DESC"],
            FORM_WINDOW_SIZE,
            "age",
        )
        .groupBy(*_TEAM_KEYS)
        .agg(F.expr(f"array_join({oldest_first}.outcome, '') AS last_five"))
    )
    return streaks.join(form, list(_TEAM_KEYS))


def _compute_rolling_form(matches: DataFrame) -> DataFrame:
    """Return one row per team and match with rolling totals that exclude the current match."""
    results = unpivot_team_results(matches).selectExpr(
        *_TEAM_KEYS,
        *_MATCH_ORDER,
        "season_id",
        "result",
        "side",
        "points AS earned",
        "goals_for - goals_against AS margin",
    )
    agg_exprs = {
        "matches": "count(*)",
        "points": "sum(earned)",
        "goal_difference": "sum(margin)",
    }
    return with_trailing_aggregates(
        results, _TEAM_KEYS, _MATCH_ORDER, FORM_WINDOW_SIZE, agg_exprs
    )


def get_previous_season_values(market_values: DataFrame) -> DataFrame:
    """Shift each team's squad value forward one season and return it as ``previous_value``."""
    return market_values.select(
        "team",
        next_season("season_id").alias("season_id"),
        F.expr("market_value_eur AS previous_value"),
    )


def compute_pre_match_form(matches: DataFrame, market_values: DataFrame) -> DataFrame:
    """Return each match with both teams' pre-match form and previous-season squad value."""
    sides = ("home", "away")
    form_exprs = {
        "matches": "int(matches)",
        "points": "int(coalesce(points, 0))",
        "goal_difference": "coalesce(goal_difference, 0)",
    }

    def pivot_metric(side: str, name: str, expr: str) -> Column:
        return F.expr(f"max({expr}) FILTER (WHERE side = '{side}') AS {side}_{name}")

    return (
        skew_join(
            _compute_rolling_form(matches),
            get_previous_season_values(market_values),
            ["season_id", "team"],
        )
        .groupBy("match_id", "result")
        .agg(
            *(
                pivot_metric(side, name, expr)
                for side in sides
                for name, expr in form_exprs.items()
            ),
            *(pivot_metric(side, "previous_value", "previous_value") for side in sides),
        )
        .selectExpr("* EXCEPT (result)", "result")
    )
