SELECT DISTINCT season_id, season_id::INT AS start_year, season_id::INT + 1 AS end_year
FROM (
    SELECT {{readable_season(season)}} AS season_id
    FROM (SELECT season FROM raw_matches UNION ALL SELECT season FROM raw_club_values)
)
WHERE season_id IS NOT NULL
