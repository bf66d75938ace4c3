WITH spells AS (FROM {{player_club_spells}} LEFT JOIN clubs USING (club_id)), first_moves AS (
    SELECT year(arrival.valid_from)::INT AS move_year,
        departure.domestic_competition_id AS from_competition,
        arrival.domestic_competition_id AS to_competition, arrival.first_value_eur
    FROM spells departure
    JOIN spells arrival
        ON arrival.player_id = departure.player_id AND arrival.valid_from = departure.valid_to
    WHERE from_competition != to_competition
    QUALIFY row_number() OVER (
        PARTITION BY move_year, from_competition, to_competition, arrival.player_id
        ORDER BY arrival.valid_from) = 1
)
SELECT move_year, from_competition, to_competition, count(*) AS players,
    coalesce(sum(first_value_eur), 0)::BIGINT AS value_eur
FROM first_moves
GROUP BY ALL
