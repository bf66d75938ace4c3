SELECT match_id, competition, season_id, match_date, home_team, away_team, home_goals, away_goals,
    result, match_slug
FROM {{latest_documents}}
WHERE is_sound
