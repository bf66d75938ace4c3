SELECT coalesce(c.domestic_competition_id, '') AS competition, count(*) AS valuations,
    count(*) - count(valuation_date) AS null_dates,
    count(*) - count(*) FILTER (market_value_in_eur > 0) AS bad_values,
    count(*) - count(p.player_id) AS unknown_players,
    count(*) - count(c.club_id) AS unknown_clubs,
    count(p.player_id) - count({{birth_year(p.date_of_birth)}}) AS bad_birth_dates,
    count(*) - count(DISTINCT (v.player_id, valuation_date, market_value_in_eur, current_club_id))
        AS surplus_copies
FROM player_valuations v
LEFT JOIN players p ON p.player_id = v.player_id
LEFT JOIN clubs c ON c.club_id = v.current_club_id
GROUP BY 1
