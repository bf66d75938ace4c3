WITH standing AS (
    SELECT {{canonical(club_name)}} AS team, market_value_in_eur, valuation_date,
        lead(valuation_date, 1, DATE '9999-12-31') OVER (
            PARTITION BY player_id
            ORDER BY valuation_date, market_value_in_eur NULLS FIRST, current_club_id NULLS FIRST
        ) AS superseded
    FROM player_valuations LEFT JOIN clubs ON club_id = current_club_id
    WHERE valuation_date IS NOT NULL
)
SELECT match_id, count(v.team) FILTER (side = 'home') AS home_players,
    coalesce(sum(market_value_in_eur) FILTER (side = 'home'), 0)::BIGINT AS home_value,
    count(v.team) FILTER (side = 'away') AS away_players,
    coalesce(sum(market_value_in_eur) FILTER (side = 'away'), 0)::BIGINT AS away_value
FROM {{team_match_results}} r
LEFT JOIN standing v
    ON v.team = r.team AND valuation_date < match_date::DATE AND superseded >= match_date::DATE
GROUP BY match_id
