SELECT m.*, h.stadium_name, h.capacity
FROM {{silver_matches}} m
LEFT JOIN {{silver_stadium_history}} h
    ON h.team = m.home_team
    AND m.season_id::INT BETWEEN coalesce(h.opened_date, 0) AND coalesce(h.closed_date - 1, 9999)
QUALIFY row_number() OVER (
    PARTITION BY m.match_id ORDER BY coalesce(h.opened_date, 0) DESC, h.stadium_name) = 1
