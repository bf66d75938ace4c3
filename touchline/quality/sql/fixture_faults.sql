WITH finished AS (
    SELECT * FROM {{silver_matches}}
    WHERE competition != 'OPEN' AND season_id < (SELECT max(season_id) FROM {{silver_seasons}})
), members AS (
    SELECT DISTINCT competition, season_id, unnest([home_team, away_team]) AS team FROM finished
), fixtures AS (
    SELECT competition, season_id, h.team AS home_team, a.team AS away_team
    FROM members h JOIN members a USING (competition, season_id)
    WHERE h.team != a.team
)
SELECT competition, season_id, home_team, away_team, count(match_id) AS matches,
    coalesce(list(match_id ORDER BY match_id) FILTER (match_id IS NOT NULL), []) AS match_ids
FROM fixtures LEFT JOIN finished USING (competition, season_id, home_team, away_team)
GROUP BY competition, season_id, home_team, away_team
HAVING count(match_id) != 1
