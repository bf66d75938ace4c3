WITH delivered AS (
    SELECT *, row_number() OVER (ORDER BY ingested_at, response_id, match_no) AS id
    FROM (
        SELECT response_id, competition, season, 'preview' AS run_id, fetched_at AS ingested_at,
            unnest(documents)::VARCHAR AS payload, generate_subscripts(documents, 1) AS match_no
        FROM (
            SELECT *, json_extract(if(json_valid(body), body, NULL), '$.matches[*]') AS documents
            FROM match_responses
            WHERE http_status = 200 AND trim(season, ' ') IN ('2023', '2024', '2025')
        )
    )
), offers AS (
    WITH raw_matches AS (FROM delivered) SELECT * FROM {{latest_documents}}
), keyless AS (
    WITH raw_matches AS (FROM delivered) SELECT id FROM {{typed_documents}} WHERE match_id IS NULL
)
SELECT o.match_id, o.competition, response_id, match_no::INT AS match_no,
    CASE WHEN o.home_goals IS NULL THEN 'unplayed'
         WHEN NOT is_sound THEN 'refused'
         WHEN s.match_id IS NULL THEN 'inserted'
         WHEN s.home_goals = o.home_goals AND s.away_goals = o.away_goals
              AND s.match_slug IS NOT DISTINCT FROM o.match_slug THEN 'unchanged'
         ELSE 'updated' END AS effect,
    refusal AS reason, s.match_id IS NOT NULL AS is_stored
FROM offers o
JOIN delivered USING (id)
LEFT JOIN {{silver_matches}} s ON s.match_id = o.match_id
UNION ALL
SELECT NULL, competition, response_id, match_no::INT, 'refused', 'no_match_id', false
FROM keyless JOIN delivered USING (id)
