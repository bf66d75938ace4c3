"""Squad and player history derived from individual player valuations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.dates import next_season, utc_date
from touchline.functions.names import canonical_name
from touchline.operators.joins import join_roles, skew_join, disable_broadcast
from touchline.operators.latest import top_per_key
from touchline.scratch import checkpoint
from touchline.sources.valuations import daily_valuations

_PLAYER_WINDOW = "OVER (PARTITION BY player_id ORDER BY valuation_date)"


def _compute_squad_deltas(valuations: DataFrame, clubs: DataFrame) -> DataFrame:
    """Convert valuations to deltas in squad size and value.

    Each valuation is added the day after its date and subtracted the day after it is superseded.
    """
    teams = clubs.select("club_id", canonical_name("club_name").alias("team"))
    deltas = (
        daily_valuations(valuations)
        .selectExpr(
            "club_id",
            "valuation_date",
            f"lead(valuation_date) {_PLAYER_WINDOW} AS superseded",
            "coalesce(market_value_in_eur, 0) AS worth",
        )
        .selectExpr(
            "club_id",
            "stack(2, valuation_date + 1, 1, worth, superseded + 1, -1, -worth) "
            "AS (day, players, value)",
        )
        .filter("day IS NOT NULL")
    )
    return skew_join(
        deltas, teams.filter("team IS NOT NULL"), ["club_id"], "inner"
    ).drop("club_id")


def compute_squad_value_at_match(
    matches: DataFrame, valuations: DataFrame, clubs: DataFrame
) -> DataFrame:
    """Compute the size and value of both squads as of the day before each match.

    Avoids joining matches to players by taking a running sum of squad deltas and filtering to
    match days. With one row per team and day, the date range bounds each window partition.
    """
    sides = ["home", "away"]
    fixtures = checkpoint(
        matches.select(
            "match_id", "home_team", "away_team", utc_date("match_date").alias("day")
        )
    )
    match_days = fixtures.selectExpr(
        "explode(array(home_team, away_team)) AS team",
        "day",
        "0 AS players",
        "0L AS value",
    )
    team_window = "OVER (PARTITION BY team ORDER BY day)"
    squads = (
        _compute_squad_deltas(valuations, clubs)
        .unionByName(match_days)
        .groupBy("team", "day")
        .agg(
            F.expr(f"sum(sum(players)) {team_window} AS players"),
            F.expr(f"sum(sum(value)) {team_window} AS value"),
            F.expr("bool_or(players = 0) AS is_match_day"),
        )
        .filter("is_match_day")
    )
    return join_roles(
        fixtures, disable_broadcast(squads), "team", sides, ["day"]
    ).selectExpr(
        "match_id",
        *(f"{side}_{name}" for side in sides for name in ("players", "value")),
    )


def compute_club_spells(valuations: DataFrame) -> DataFrame:
    """Compute each player's club spells. A spell ends at the first valuation at the next club."""
    spell_window = "OVER (PARTITION BY player_id ORDER BY spell_no)"
    return (
        daily_valuations(valuations.filter("current_club_id IS NOT NULL"))
        .selectExpr("*", f"NOT club_id <=> lag(club_id) {_PLAYER_WINDOW} AS arrives")
        .selectExpr("*", f"int(count_if(arrives) {_PLAYER_WINDOW}) AS spell_no")
        .groupBy("player_id", "spell_no", "club_id")
        .agg(
            F.expr("min(valuation_date) AS valid_from"),
            F.expr(f"lead(min(valuation_date)) {spell_window} AS valid_to"),
            F.expr("count(*) AS valuations"),
            F.expr("min_by(market_value_in_eur, valuation_date) AS first_value_eur"),
            F.expr("max_by(market_value_in_eur, valuation_date) AS last_value_eur"),
        )
    )


def compute_transfer_flows(spells: DataFrame, clubs: DataFrame) -> DataFrame:
    """Aggregate player counts and value on arrival for transfers between competitions, by year.

    Takes the output of ``compute_club_spells``. Only transfers between two known, different
    competitions count. A player who repeats a transfer within a year is counted once, using the
    value from the first transfer.
    """
    transfers = spells.selectExpr(
        "year(valid_from) AS move_year",
        "lag(club_id) OVER (PARTITION BY player_id ORDER BY spell_no) AS from_club_id",
        "club_id AS to_club_id",
        "player_id",
        "spell_no",
        "first_value_eur",
    ).filter("from_club_id IS NOT NULL")
    leagues = clubs.selectExpr("club_id", "domestic_competition_id AS competition")
    flow_keys = ("move_year", "from_competition", "to_competition")
    return (
        join_roles(transfers, leagues, "club_id", ["from", "to"])
        .filter("from_competition != to_competition")
        .groupBy(*flow_keys, "player_id")
        .agg(F.expr("min_by(first_value_eur, spell_no) AS value_eur"))
        .groupBy(*flow_keys)
        .agg(
            F.expr("count(*) AS players"),
            F.expr("coalesce(sum(value_eur), 0) AS value_eur"),
        )
    )


def compute_squad_turnover(
    player_seasons: DataFrame, seasons: Sequence[str]
) -> DataFrame:
    """Split each squad's change in value into arrivals, departures and revaluation.

    A season is included only if both it and the previous season are in ``seasons``.
    """
    comparable_seasons = [
        season for season in seasons if str(int(season) - 1) in seasons
    ]
    # Emit each valuation twice: as `later` for its own season and as `earlier` for the next.
    stack_expr = "stack(2, season_id, NULL, worth, following, worth, NULL) AS (season_id, earlier, later)"
    return (
        player_seasons.withColumns(
            {
                "worth": F.expr("coalesce(market_value_in_eur, 0)"),
                "following": next_season("season_id"),
            }
        )
        .selectExpr("club_id", "player_id", stack_expr)
        .filter(F.col("season_id").isin(comparable_seasons))
        .groupBy("season_id", "club_id", "player_id")
        .agg(F.expr("max(earlier) AS earlier"), F.expr("max(later) AS later"))
        .groupBy("season_id", "club_id")
        .agg(
            F.expr("count(earlier, later) AS kept"),
            F.expr("count_if(earlier IS NULL) AS arrived"),
            F.expr("count_if(later IS NULL) AS departed"),
            F.expr("sum(IF(earlier IS NULL, later, 0)) AS arrived_value"),
            F.expr("sum(IF(later IS NULL, earlier, 0)) AS departed_value"),
            F.expr("coalesce(sum(later - earlier), 0) AS revaluation"),
        )
    )


def get_top_valued_players(
    player_seasons: DataFrame, players: DataFrame, top_n: int
) -> DataFrame:
    """Return the most valuable players per competition and season, with their squad value share."""
    league_keys = ["competition", "season_id"]
    squad_keys = ["club_id", "season_id"]
    valued_players = checkpoint(player_seasons.filter("market_value_in_eur > 0"))
    squads = valued_players.groupBy(*squad_keys).agg(
        F.expr("sum(market_value_in_eur) AS squad_value")
    )
    return (
        top_per_key(
            valued_players,
            league_keys,
            ["market_value_in_eur DESC", "player_id"],
            top_n,
            "place",
        )
        .join(squads, squad_keys)
        .join(players.select("player_id", "player_name"), "player_id", "left")
        .selectExpr(
            *league_keys,
            "place",
            "player_id",
            "player_name",
            "club_name",
            "market_value_in_eur",
            "market_value_in_eur / squad_value AS squad_share",
        )
    )
