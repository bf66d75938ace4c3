SELECT *,
    CASE WHEN home_goals IS NULL THEN NULL
         WHEN season_id IS NULL THEN 'bad_season'
         WHEN match_date IS NULL THEN 'bad_date'
         WHEN home_name IS NULL OR away_name IS NULL THEN 'no_team'
         WHEN away_goals IS NULL THEN 'no_away_goals'
         WHEN least(home_goals, away_goals) < 0 THEN 'negative_goals'
         WHEN home_team = away_team THEN 'same_team' END AS refusal
FROM {{typed_documents}}
WHERE match_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY ingested_at DESC, id DESC) = 1
