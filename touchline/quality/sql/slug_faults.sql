WITH played AS {{silver_matches}}
SELECT match_id, 'missing' AS fault, competition, match_slug FROM played WHERE match_slug IS NULL
UNION ALL
SELECT match_id, 'malformed', competition, match_slug FROM played
WHERE NOT regexp_full_match(match_slug, '\d{4}-\d\d-\d\d(_[A-Z]{3}){2}')
UNION ALL
SELECT match_id, 'repeated', competition, match_slug FROM played
QUALIFY count(match_slug) OVER (PARTITION BY competition, match_slug) > 1
