SELECT source_name, source_system, {{canonical(source_name)}} AS canonical_name,
    min(ingested_at) AS first_seen
FROM (
    SELECT unnest([home_name, away_name]) AS source_name, 'api' AS source_system, ingested_at
    FROM {{typed_documents}}
    UNION ALL SELECT raw_team_name, 'kaggle', {{utc(ingested_at)}} FROM raw_club_values
    UNION ALL SELECT raw_wiki_club, 'wiki', {{utc(ingested_at)}} FROM raw_stadiums
)
WHERE source_name IS NOT NULL
GROUP BY source_name, source_system
