SELECT canonical_name,
    first(source_name ORDER BY list_position(['api', 'kaggle', 'wiki'], source_system), source_name)
        AS display_name,
    row_number() OVER (ORDER BY canonical_name) AS team_id
FROM {{silver_name_xref}}
GROUP BY canonical_name
