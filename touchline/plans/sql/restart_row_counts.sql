WITH first_load AS (
    WITH raw_matches AS {{rows_before_cut_off(raw_matches)}},
        raw_club_values AS {{rows_before_cut_off(raw_club_values)}},
        raw_stadiums AS {{rows_before_cut_off(raw_stadiums)}}
    SELECT * FROM {{silver_row_counts}} UNION ALL SELECT * FROM {{gold_row_counts}}
), merged AS {{silver_matches_upsert}}, second_load AS (
    SELECT ['seasons', 'dim_season'] AS table_names, count(*) AS row_count FROM {{silver_seasons}}
    UNION ALL SELECT ['teams', 'dim_team'], count(*) FROM {{silver_teams}}
    UNION ALL SELECT ['team_name_xref'], count(*) FROM {{silver_name_xref}}
    UNION ALL SELECT ['team_market_values'], count(*) FROM {{silver_market_values_upsert}}
    UNION ALL SELECT ['stadium_history', 'dim_stadium'], count(*) FROM {{silver_stadiums_upsert}}
    UNION ALL SELECT ['matches', 'fct_match'], count(*) FROM merged
    UNION ALL
    SELECT ['dim_date'], coalesce(max(match_date)::DATE - min(match_date)::DATE + 1, 0) FROM merged
    UNION ALL
    SELECT ['fct_team_season'], count(*)
    FROM (SELECT DISTINCT competition, season_id, unnest([home_team, away_team]) FROM merged)
)
SELECT 'stopped' AS phase, * FROM first_load
UNION ALL SELECT 'restarted', unnest(table_names), row_count FROM second_load
UNION ALL SELECT 'repeated', unnest(table_names), row_count FROM second_load
