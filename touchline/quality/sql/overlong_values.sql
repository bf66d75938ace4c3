WITH named AS {{silver_teams}}
SELECT column_name, text_value, length(text_value)::INT AS characters, count(*) AS row_count
FROM (
    SELECT 'canonical_name' AS column_name, canonical_name AS text_value, 100 AS width FROM named
    UNION ALL SELECT 'display_name', display_name, 100 FROM named
    UNION ALL SELECT 'source_name', source_name, 255 FROM {{silver_name_xref}}
    UNION ALL SELECT 'stadium_name', stadium_name, 150 FROM {{silver_stadium_history}}
    UNION ALL SELECT 'match_slug', match_slug, 20 FROM {{silver_matches}}
)
WHERE length(text_value) > width
GROUP BY column_name, text_value
