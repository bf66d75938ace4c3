SELECT 'seasons' AS table_name, count(*) AS row_count FROM {{silver_seasons}}
UNION ALL SELECT 'teams', count(*) FROM {{silver_teams}}
UNION ALL SELECT 'team_name_xref', count(*) FROM {{silver_name_xref}}
UNION ALL SELECT 'team_market_values', count(*) FROM {{silver_market_values}}
UNION ALL SELECT 'stadium_history', count(*) FROM {{silver_stadium_history}}
UNION ALL SELECT 'matches', count(*) FROM {{silver_matches}}
