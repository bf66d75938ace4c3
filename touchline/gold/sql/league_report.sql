SELECT competition, season_id, team, display_name, tables.* EXCLUDE (competition, season_id, team),
    stadium_name
FROM {{valued_league_tables}} tables
JOIN {{silver_teams}} ON canonical_name = team
LEFT JOIN (
    SELECT DISTINCT competition, season_id, home_team AS team, stadium_name FROM {{match_grounds}}
) USING (competition, season_id, team)
