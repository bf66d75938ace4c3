WITH keyed AS (
    SELECT 'raw_matches' AS source_table, id, run_id, ingested_at, match_id::VARCHAR AS row_key
    FROM {{typed_documents}}
    UNION ALL
    SELECT 'raw_club_values', id, run_id, {{utc(ingested_at)}}, team || '.' || season_id
    FROM {{typed_values}}
    UNION ALL
    SELECT 'raw_stadiums', id, run_id, {{utc(ingested_at)}}, team || '.' || stadium_name
    FROM {{typed_stadiums}}
), placed AS (
    SELECT *, lag(id) OVER history IS NULL AS is_first, lead(id) OVER history IS NULL AS is_last
    FROM keyed
    WINDOW history AS (PARTITION BY source_table, row_key ORDER BY ingested_at, id)
)
SELECT source_table, run_id, min(ingested_at) AS ingested_at, count(*) AS row_count,
    count(*) - count(row_key) AS keyless_rows, count(row_key) FILTER (is_first) AS new_keys,
    count(row_key) FILTER (is_last) AS latest_keys
FROM placed
GROUP BY source_table, run_id
