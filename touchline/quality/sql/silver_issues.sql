WITH seasons AS {{silver_seasons}}, played AS {{silver_matches}}, worth AS {{silver_market_values}}
SELECT 'match_count' AS check_name, competition || '|' || season_id AS subject, count(*) AS found
FROM played
GROUP BY competition, season_id
HAVING found > 380 OR found < 380 AND season_id != (SELECT max(season_id) FROM seasons)
UNION ALL
SELECT 'match_count', season_id, 0 FROM seasons ANTI JOIN played USING (season_id)
UNION ALL
SELECT 'missing_valuations', season_id, 0 FROM seasons ANTI JOIN worth USING (season_id)
UNION ALL
SELECT 'active_stadiums', team_name, count(*) AS found FROM {{dim_stadium}}
WHERE is_current GROUP BY team_name HAVING found > 1
UNION ALL
SELECT 'value_range', '', count(*) AS found FROM worth
WHERE market_value_eur NOT BETWEEN 1 AND 5000000000 HAVING found > 0
UNION ALL
SELECT 'teams_empty', '', count(*) AS found FROM {{silver_teams}} HAVING found = 0
