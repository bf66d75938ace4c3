"""Silver layer audits that return the rows behind the quality gate counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline import tables as t
from touchline.config import FRIENDLIES_COMPETITION
from touchline.functions.dates import start_year, utc_date
from touchline.gold.standings import LEAGUE_SEASON_KEYS
from touchline.operators.frames import union_all
from touchline.operators.intervals import find_overlapping_periods
from touchline.operators.joins import join_roles, skew_join
from touchline.operators.pairs import find_missing_pairs
from touchline.scratch import checkpoint
from touchline.silver.seasons import latest_season_id
from touchline.silver.stadiums import TENANCY_PERIOD
from touchline.silver.teams import SOURCE_SYSTEMS
from touchline.store.table import Table, TableReader

# Maximum string column lengths, in characters, declared by relational copies of the warehouse.
COLUMN_WIDTHS = {
    t.TEAMS: {"canonical_name": 100, "display_name": 100},
    t.TEAM_NAME_XREF: {"source_name": 255},
    t.STADIUM_HISTORY: {"stadium_name": 150},
    t.MATCHES: {"match_slug": 20},
}

_SLUG_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}_[A-Z]{3}_[A-Z]{3}\z"


def find_overlong_values(silver: TableReader) -> DataFrame:
    """Return string values that exceed their column width, with a row count for each."""

    def unpivot_string_columns(table: Table, widths: dict[str, int]) -> DataFrame:
        stack_args = ", ".join(
            f"'{name}', {name}, {width}" for name, width in widths.items()
        )
        return silver.read(table).selectExpr(
            f"stack({len(widths)}, {stack_args}) AS (column_name, text_value, width)"
        )

    return (
        union_all(
            unpivot_string_columns(table, widths)
            for table, widths in COLUMN_WIDTHS.items()
        )
        .filter("length(text_value) > width")
        .groupBy("column_name", "text_value")
        .agg(
            F.expr("length(text_value) AS characters"), F.expr("count(*) AS row_count")
        )
    )


def find_source_coverage_gaps(xref: DataFrame, matches: DataFrame) -> DataFrame:
    """Return teams missing from at least one source, usually because name matching failed."""
    columns = {system: f"{system}_spellings" for system in SOURCE_SYSTEMS}
    mentions = xref.select("canonical_name", "source_system").unionByName(
        matches.selectExpr("explode(array(home_team, away_team)) AS canonical_name"),
        allowMissingColumns=True,
    )
    return (
        mentions.groupBy("canonical_name")
        .agg(
            *(
                F.expr(f"count_if(source_system = '{s}') AS {name}")
                for s, name in columns.items()
            ),
            F.expr("count_if(source_system IS NULL) AS matches_played"),
        )
        .filter(f"least({', '.join(columns.values())}) = 0")
    )


def find_slug_faults(matches: DataFrame) -> DataFrame:
    """Return one row per match and slug error: 'missing', 'malformed' or 'repeated'."""
    key = ["competition", "match_slug"]
    slugs = checkpoint(matches.select("match_id", *key))
    duplicates = (
        slugs.filter("match_slug IS NOT NULL").groupBy(*key).count().filter("count > 1")
    )
    fault_expr = f"""
        explode(array_compact(array(
            IF(match_slug IS NULL, 'missing', NULL),
            IF(match_slug NOT RLIKE r'{_SLUG_PATTERN}', 'malformed', NULL),
            IF(count > 1, 'repeated', NULL)))) AS fault
    """
    return skew_join(slugs, duplicates, key).selectExpr("match_id", fault_expr, *key)


def find_fixture_faults(matches: DataFrame, seasons: DataFrame) -> DataFrame:
    """Return missing or duplicate fixtures in completed league seasons."""
    team_columns = ("home_team", "away_team")
    is_completed = F.col("season_id") < latest_season_id(seasons)
    fixture_key = [*LEAGUE_SEASON_KEYS, *team_columns]
    league_matches = matches.filter(
        is_completed & (F.col("competition") != FRIENDLIES_COMPETITION)
    )
    played = checkpoint(league_matches.select(*fixture_key, "match_id"))
    fixture_counts = checkpoint(
        played.groupBy(*fixture_key).agg(F.expr("count(*) AS matches"))
    )
    duplicates = (
        skew_join(played, fixture_counts.filter("matches > 1"), fixture_key, "inner")
        .groupBy(*fixture_key, "matches")
        .agg(F.expr("sort_array(collect_list(match_id)) AS match_ids"))
    )
    missing = find_missing_pairs(fixture_counts, LEAGUE_SEASON_KEYS, *team_columns)
    return duplicates.unionByName(
        missing.selectExpr("*", "0L AS matches", "array() AS match_ids")
    )


def find_stadium_overlaps(history: DataFrame, matches: DataFrame) -> DataFrame:
    """Return each team's overlapping stadium tenancies and the number of home matches affected."""
    # Aggregate first so the array holds one entry per season, regardless of the match count.
    home_matches = (
        matches.groupBy(
            F.expr("home_team AS team"), start_year("season_id").alias("year")
        )
        .count()
        .groupBy("team")
        .agg(F.expr("collect_list(struct(year, count)) AS seasons"))
    )
    overlap = "filter(seasons, s -> s.year >= from_year AND (to_year IS NULL OR s.year < to_year))"
    return skew_join(
        find_overlapping_periods(history, TENANCY_PERIOD), home_matches, ["team"]
    ).selectExpr(
        "team",
        "label_a AS stadium_a",
        "label_b AS stadium_b",
        "from_year",
        "to_year",
        f"coalesce(aggregate({overlap}, 0L, (total, s) -> total + s.count), 0) AS matches_affected",
    )


def find_dimension_orphans(matches: DataFrame, snapshot: TableReader) -> DataFrame:
    """Return matches whose team, season or date is missing from an earlier silver ``snapshot``."""
    teams = snapshot.read(t.TEAM_NAME_XREF).selectExpr(
        "canonical_name AS team", "true AS known"
    )
    seasons = snapshot.read(t.SEASONS).agg(F.collect_list("season_id")).scalar()
    # The date dimension has no gaps, so a min/max range check is enough.
    date_range = (
        snapshot.read(t.MATCHES)
        .select(utc_date("match_date").alias("day"))
        .selectExpr("struct(min(day) AS first, max(day) AS last)")
        .scalar()
    )
    return (
        join_roles(matches, teams.distinct(), "team", ["home", "away"])
        .withColumns(
            {"seasons": seasons, "calendar": date_range, "day": utc_date("match_date")}
        )
        .selectExpr(
            "match_id",
            "home_known IS NULL AS home_missing",
            "away_known IS NULL AS away_missing",
            "NOT array_contains(seasons, season_id) AS season_missing",
            "coalesce(day NOT BETWEEN calendar.first AND calendar.last, true) AS date_missing",
        )
        .filter("home_missing OR away_missing OR season_missing OR date_missing")
    )
