SELECT team, season_id, market_value_eur, squad_size, avg_age AS avg_player_age
FROM {{latest_values}}
WHERE market_value_eur > 0 AND coalesce(squad_size, 1) > 0
