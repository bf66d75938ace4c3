WITH squads AS (
    SELECT season_id, club_name, coalesce(sum(market_value_in_eur), 0) AS worth, count(*) AS size,
        10 * sum(age) // count(age) AS tenths,
        2 * (10 * sum(age) % count(age)) - count(age) AS beyond_half
    FROM {{season_player_valuations}} JOIN clubs USING (club_id)
    WHERE club_name != ''
    GROUP BY season_id, club_name
)
SELECT season_id AS season, club_name AS raw_team_name, worth::BIGINT AS market_value_eur,
    size::INT AS squad_size,
    ((tenths + (beyond_half > 0 OR beyond_half = 0 AND tenths % 2 = 1)::INT)::INT * 0.1)
        ::DECIMAL(4, 1) AS avg_age
FROM squads
