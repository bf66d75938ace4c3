SELECT source_table, team, key_part, list_sort(list(DISTINCT spelling)) AS spellings,
    last(spelling ORDER BY ingested_at, id) AS winning_spelling
FROM (
    SELECT 'raw_club_values' AS source_table, team, season_id AS key_part,
        raw_team_name AS spelling, ingested_at, id
    FROM {{typed_values}}
    UNION ALL
    SELECT 'raw_stadiums', team, stadium_name, raw_wiki_club, ingested_at, id
    FROM {{typed_stadiums}}
)
WHERE key_part IS NOT NULL
GROUP BY source_table, team, key_part
HAVING count(DISTINCT spelling) > 1
