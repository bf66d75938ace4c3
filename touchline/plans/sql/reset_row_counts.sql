SELECT *, true AS dropped, 0::BIGINT AS rows_after
FROM (
    SELECT 'raw' AS layer, 'raw_matches' AS table_name, count(*) AS rows_before FROM raw_matches
    UNION ALL SELECT 'raw', 'raw_club_values', count(*) FROM raw_club_values
    UNION ALL SELECT 'raw', 'raw_stadiums', count(*) FROM raw_stadiums
    UNION ALL SELECT 'silver', * FROM {{silver_row_counts}}
    UNION ALL SELECT 'gold', * FROM {{gold_row_counts}}
)
