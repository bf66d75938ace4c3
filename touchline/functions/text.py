"""Parse typed values from raw strings. Malformed input returns null instead of raising."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from touchline.config import SEASON_PATTERN

# ISO-8601 timestamps: the common UTC form, which Spark casts directly, and the general form. Date
# and time must use all separators or none. The capture groups are year, month, day, hour, minute,
# second, fraction and zone.
_UTC_TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ"
_ISO_TIMESTAMP_PATTERN = (
    r"(?=\d{4}-\d\d-\d\dT\d\d:\d\d\D|\d{8}T\d++[^:])"
    r"(\d{4})-?(\d\d)-?(\d\d)T(\d\d):?(\d\d)(?::?(\d\d)(?:[.,](\d+))?)?(Z|[+-]\d\d(?::?\d\d)?)"
)


def _null_unless_matches(text: str, pattern: str) -> str:
    return rf"IF({text} RLIKE r'^{pattern}\z', {text}, NULL)"


def _strip_non_digits(text: str) -> str:
    return f"regexp_replace({text}, '[^0-9]', '')"


def parse_integer(text: str, data_type: str) -> Column:
    """Parse digits with an optional minus sign as ``data_type``; null on overflow."""
    return F.expr(f"try_cast({_null_unless_matches(text, '-?[0-9]+')} AS {data_type})")


def parse_timestamp(text: str) -> Column:
    """Parse an ISO-8601 timestamp. A zone is required, so the session time zone has no effect."""
    iso_text = _null_unless_matches(text, _ISO_TIMESTAMP_PATTERN)
    normalized = f"regexp_replace({iso_text}, r'{_ISO_TIMESTAMP_PATTERN}', '$1-$2-$3T$4:$5:$6.$7$8')"
    with_seconds = f"replace({normalized}, ':.', ':00.')"
    castable = f"coalesce({_null_unless_matches(text, _UTC_TIMESTAMP_PATTERN)}, {with_seconds})"
    return F.expr(f"try_cast({castable} AS timestamp_ltz)")


def season_id(text: str) -> Column:
    """Trim and validate a season's start year, returning it as a string."""
    return F.expr(_null_unless_matches(f"trim({text})", SEASON_PATTERN))


def parse_digits(text: str) -> Column:
    """Strip non-digits and cast to int; null if empty or too large. '41,000†' gives 41000."""
    return F.expr(f"try_cast({_strip_non_digits(text)} AS int)")


def parse_leading_year(text: str) -> Column:
    """The number formed by the first four digits: 'c. 1892, rebuilt 1990' gives 1892."""
    return F.expr(f"int(left(nullif({_strip_non_digits(text)}, ''), 4))")


def parse_birth_year(text: str) -> Column:
    """Extract the year from a string that starts with a valid YYYY-MM-DD date."""
    date_text = _null_unless_matches(f"left({text}, 10)", r"\d{4}-\d\d-\d\d")
    return F.expr(f"year(try_cast({date_text} AS date))")
