"""Column expressions for match results, points, slugs and squad age."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from touchline.functions.dates import utc_date

WIN_POINTS = 3
DRAW_POINTS = 1


def _compare_scores(
    left: str,
    right: str,
    if_greater: str | int,
    if_equal: str | int,
    if_less: str | int,
) -> Column:
    return F.expr(
        f"CASE WHEN {left} > {right} THEN {if_greater!r} WHEN {left} = {right} THEN {if_equal!r} "
        f"WHEN {left} < {right} THEN {if_less!r} END"
    )


def match_result(home_goals: str, away_goals: str) -> Column:
    """Return 'H' for a home win, 'D' for a draw or 'A' for an away win."""
    return _compare_scores(home_goals, away_goals, "H", "D", "A")


def team_outcome(goals_for: str, goals_against: str) -> Column:
    """Return 'W', 'D' or 'L' from one team's perspective."""
    return _compare_scores(goals_for, goals_against, "W", "D", "L")


def points(goals_for: str, goals_against: str) -> Column:
    """Return the league points awarded for a score."""
    return _compare_scores(goals_for, goals_against, WIN_POINTS, DRAW_POINTS, 0)


def match_slug(kick_off: str, home_code: str, away_code: str) -> Column:
    """Build a match slug from the UTC date and both team codes; null if either code is null."""
    separator = F.lit("_")
    return F.concat(
        utc_date(kick_off).cast("string"), separator, home_code, separator, away_code
    )


def mean_age(age_sum: str, age_count: str) -> Column:
    """Return the exact mean age rounded half-even to one decimal, or null if there are no ages."""
    mean = F.try_divide(F.col(age_sum).cast("decimal(20,0)"), age_count)
    return F.bround(mean, 1).try_cast("decimal(4,1)")
