"""Date expressions. Days and weeks are in UTC regardless of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SECONDS_PER_DAY = 24 * 60 * 60

# A season runs from 1 August to 30 June, so July belongs to no season.
_SUMMER_BREAK_MONTH = 7


def utc_date(timestamp: str) -> Column:
    """Return the UTC date of a timestamp."""
    epoch_days = f"floor(unix_seconds({timestamp}) / {_SECONDS_PER_DAY})"
    return F.expr(f"date_from_unix_date(int({epoch_days}))")


def utc_week_start(timestamp: str) -> Column:
    """Return the Monday of the UTC week containing a timestamp."""
    return F.trunc(utc_date(timestamp), "week")


def month_name(date: str) -> Column:
    """Return the full English month name of a date."""
    return F.expr(f"date_format({date}, 'MMMM')")


def day_name(date: str) -> Column:
    """Return the full English weekday name of a date."""
    return F.expr(f"date_format({date}, 'EEEE')")


def date_to_season(date: str) -> Column:
    """Return the season containing a date, or null during the summer break."""
    start_year_expr = f"year({date}) - int(month({date}) < {_SUMMER_BREAK_MONTH})"
    return F.expr(
        f"IF(month({date}) = {_SUMMER_BREAK_MONTH}, NULL, string({start_year_expr}))"
    )


def start_year(season: str) -> Column:
    """Return a season's start year as an integer."""
    return F.expr(f"int({season})")


def next_season(season: str) -> Column:
    """Return the ID of the following season."""
    return F.expr(f"string(int({season}) + 1)")


def season_label(season: str) -> Column:
    """Format a season for display, e.g. '2023' becomes '2023/24'."""
    return F.expr(f"concat({season}, '/', right(string(int({season}) + 1), 2))")
