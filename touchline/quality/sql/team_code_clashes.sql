SELECT competition, season_id, tla, team, count(*) AS matches,
    count(*) OVER (PARTITION BY competition, season_id, tla) AS teams_sharing
FROM (
    SELECT competition, season_id, unnest([home_tla, away_tla]) AS tla,
        unnest([home_team, away_team]) AS team
    FROM {{latest_documents}} WHERE is_sound
)
WHERE tla IS NOT NULL
GROUP BY competition, season_id, tla, team
QUALIFY teams_sharing > 1
