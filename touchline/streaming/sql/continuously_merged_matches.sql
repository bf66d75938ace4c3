WITH offers AS (
    SELECT * FROM {{typed_documents}}
    WHERE match_id IS NOT NULL
    QUALIFY id = max(id) OVER (PARTITION BY match_id, ingested_at) AND is_sound
)
SELECT match_id, f.competition, f.season_id, f.match_date, f.home_team, f.away_team, l.home_goals,
    l.away_goals, l.result, l.match_slug
FROM (FROM offers QUALIFY ingested_at = min(ingested_at) OVER (PARTITION BY match_id)) f
JOIN (FROM offers QUALIFY ingested_at = max(ingested_at) OVER (PARTITION BY match_id)) l
    USING (match_id)
