SELECT row_number() OVER (ORDER BY competition, season_id, team) AS team_season_key, team_key,
    season_key, tables.*
FROM {{valued_league_tables}} tables
JOIN {{dim_team}} ON canonical_name = team
JOIN {{dim_season}} USING (season_id)
