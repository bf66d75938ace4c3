SELECT competition, season_id, team, market_value_eur, league_position,
    (dense_rank() OVER richest_first)::INT AS value_rank,
    (dense_rank() OVER richest_first)::INT - league_position AS places_gained,
    market_value_eur / sum(market_value_eur) OVER (PARTITION BY competition, season_id)
        AS value_share,
    market_value_eur / nullif(total_points, 0) AS eur_per_point
FROM {{valued_league_tables}}
WHERE market_value_eur IS NOT NULL
WINDOW richest_first AS (PARTITION BY competition, season_id ORDER BY market_value_eur DESC)
