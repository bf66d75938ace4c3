WITH history AS {{silver_stadium_history}}, shared AS (
    SELECT a.team, a.stadium_name AS stadium_a, b.stadium_name AS stadium_b,
        greatest(a.opened_date, b.opened_date, 0) AS from_year,
        least(a.closed_date, b.closed_date) AS to_year
    FROM history a JOIN history b ON a.team = b.team AND a.stadium_name < b.stadium_name
)
SELECT team, stadium_a, stadium_b, from_year, to_year, count(match_id) AS matches_affected
FROM shared
LEFT JOIN {{silver_matches}}
    ON home_team = team AND season_id::INT BETWEEN from_year AND coalesce(to_year - 1, 9999)
WHERE to_year IS NULL OR from_year < to_year
GROUP BY team, stadium_a, stadium_b, from_year, to_year
