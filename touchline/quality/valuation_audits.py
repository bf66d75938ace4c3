"""Audits of the valuation files before they are aggregated into bronze."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.text import parse_birth_year
from touchline.operators.joins import skew_join

_FAULT_CONDITIONS = {
    "null_dates": "valuation_date IS NULL",
    "bad_values": "coalesce(market_value_in_eur, 0) <= 0",
    "unknown_players": "birth_date_is_bad IS NULL",
    "unknown_clubs": "club_is_known IS NULL",
    "bad_birth_dates": "birth_date_is_bad",
}

# The relative rank error of each quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000


def count_valuation_faults(
    valuations: DataFrame, players: DataFrame, clubs: DataFrame
) -> DataFrame:
    """Count invalid, duplicate and orphaned valuations per competition."""
    player_lookup = players.select(
        "player_id",
        F.isnull(parse_birth_year("date_of_birth")).alias("birth_date_is_bad"),
    )
    club_lookup = clubs.selectExpr(
        "club_id AS current_club_id", "domestic_competition_id", "true AS club_is_known"
    )
    df = valuations.groupBy(*valuations.columns).agg(F.expr("count(*) AS copies"))
    df = skew_join(df, player_lookup, ["player_id"])
    df = skew_join(df, club_lookup, ["current_club_id"])
    return df.groupBy(
        F.expr("coalesce(domestic_competition_id, '') AS competition")
    ).agg(
        F.expr("sum(copies) AS valuations"),
        *(
            F.expr(f"sum(IF({cond}, copies, 0)) AS {name}")
            for name, cond in _FAULT_CONDITIONS.items()
        ),
        F.expr("sum(copies - 1) AS surplus_copies"),
    )


def estimate_value_quantiles(valuations: DataFrame, players: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of player values by year and position."""
    non_null = valuations.filter(
        "valuation_date IS NOT NULL AND market_value_in_eur IS NOT NULL"
    )
    quantiles = F.percentile_approx(
        "market_value_in_eur", [0.5, 0.9, 0.99], _QUANTILE_ACCURACY
    )
    return (
        skew_join(
            non_null, players.select("player_id", "field_position"), ["player_id"]
        )
        .groupBy(
            F.expr("year(valuation_date) AS valuation_year"),
            F.expr("coalesce(field_position, 'Unknown') AS field_position"),
        )
        .agg(F.expr("count(*) AS valuations"), quantiles.alias("q"))
        .selectExpr("* EXCEPT (q)", "q[0] AS p50", "q[1] AS p90", "q[2] AS p99")
    )
