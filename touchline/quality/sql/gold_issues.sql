WITH seasons AS {{dim_season}}, tables AS (
    SELECT *, competition || '|' || season_label AS league
    FROM {{league_tables}}
    JOIN seasons USING (season_id)
    JOIN {{silver_teams}} ON canonical_name = team
)
SELECT 'team_count' AS check_name, league AS subject, count(*) AS found
FROM tables GROUP BY league HAVING found != 20
UNION ALL
SELECT 'matches_played', league || '|' || display_name, matches_played
FROM tables WHERE matches_played != 38 AND season_id != (SELECT max(season_id) FROM seasons)
UNION ALL
SELECT 'positions', league, max(league_position) AS found
FROM tables GROUP BY league HAVING found > 20
UNION ALL
SELECT 'current_stadiums', team_name, count(*) AS found FROM {{dim_stadium}}
WHERE is_current GROUP BY team_name HAVING found > 1
UNION ALL
SELECT 'dim_team_empty', '', count(*) AS found FROM {{silver_teams}} HAVING found = 0
UNION ALL
SELECT 'dim_season_empty', '', count(*) AS found FROM seasons HAVING found = 0
UNION ALL
SELECT 'dim_date_empty', '', count(*) AS found FROM tables HAVING found = 0
