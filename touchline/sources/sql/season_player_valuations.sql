SELECT s.start_year::VARCHAR AS season_id, v.player_id, v.valuation_date, c.club_id,
    c.domestic_competition_id AS competition, v.market_value_in_eur,
    (s.start_year - {{birth_year(p.date_of_birth)}})::INT AS age
FROM player_valuations v
JOIN (VALUES (2023), (2024), (2025)) s(start_year)
    ON v.valuation_date BETWEEN make_date(s.start_year, 8, 1) AND make_date(s.start_year + 1, 6, 30)
JOIN clubs c ON c.club_id = v.current_club_id AND c.domestic_competition_id IS NOT NULL
LEFT JOIN players p ON p.player_id = v.player_id
QUALIFY row_number() OVER (
    PARTITION BY s.start_year, v.player_id
    ORDER BY v.valuation_date DESC, v.market_value_in_eur DESC NULLS LAST, c.club_id DESC) = 1
