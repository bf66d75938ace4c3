WITH daily AS (
    SELECT * FROM player_valuations
    WHERE valuation_date IS NOT NULL AND current_club_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY player_id, valuation_date
        ORDER BY market_value_in_eur DESC NULLS LAST, current_club_id DESC) = 1
), islands AS (
    SELECT *, row_number() OVER (PARTITION BY player_id ORDER BY valuation_date)
        - row_number() OVER (PARTITION BY player_id, current_club_id ORDER BY valuation_date)
        AS island
    FROM daily
), spells AS (
    SELECT player_id, current_club_id AS club_id, min(valuation_date) AS valid_from,
        list(market_value_in_eur ORDER BY valuation_date) AS worth
    FROM islands
    GROUP BY player_id, current_club_id, island
)
SELECT player_id, (row_number() OVER career)::INT AS spell_no, club_id, valid_from,
    lead(valid_from) OVER career AS valid_to, length(worth) AS valuations,
    worth[1] AS first_value_eur, worth[-1] AS last_value_eur
FROM spells
WINDOW career AS (PARTITION BY player_id ORDER BY valid_from)
