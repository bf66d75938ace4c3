SELECT match_id, m.competition, m.season_id, r.result IS NULL AS withdrawn,
    [name FOR name IN [
        if(m.competition != r.competition, 'competition', NULL),
        if(m.season_id != r.season_id, 'season_id', NULL),
        if(m.match_date != r.match_date, 'match_date', NULL),
        if(m.home_team != r.home_team, 'home_team', NULL),
        if(m.away_team != r.away_team, 'away_team', NULL)
    ] IF name IS NOT NULL] AS stale_columns
FROM {{silver_matches_upsert}} m LEFT JOIN {{silver_matches}} r USING (match_id)
WHERE withdrawn OR length(stale_columns) > 0
