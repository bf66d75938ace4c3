SELECT row_number() OVER (ORDER BY display_name, opened_date NULLS LAST, stadium_name)
        AS stadium_key,
    display_name AS team_name, stadium_name, capacity, opened_date, closed_date,
    closed_date IS NULL AS is_current
FROM {{silver_stadium_history}} JOIN {{silver_teams}} ON team = canonical_name
