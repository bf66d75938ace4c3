SELECT 'dim_team' AS table_name, count(*) AS row_count FROM {{dim_team}}
UNION ALL SELECT 'dim_season', count(*) FROM {{dim_season}}
UNION ALL SELECT 'dim_date', count(*) FROM {{dim_date}}
UNION ALL SELECT 'dim_stadium', count(*) FROM {{dim_stadium}}
UNION ALL SELECT 'fct_match', count(*) FROM {{match_grounds}}
UNION ALL SELECT 'fct_team_season', count(*) FROM {{league_tables}}
