SELECT competition, season_id,
    (row_number() OVER (
        PARTITION BY competition, season_id ORDER BY market_value_in_eur DESC, player_id
    ))::INT AS place,
    player_id, player_name, club_name, market_value_in_eur,
    market_value_in_eur / sum(market_value_in_eur) OVER (PARTITION BY club_id, season_id)
        AS squad_share
FROM {{season_player_valuations}} JOIN clubs USING (club_id) LEFT JOIN players USING (player_id)
WHERE market_value_in_eur > 0
QUALIFY place <= 10
