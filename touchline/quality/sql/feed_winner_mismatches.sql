SELECT match_id, id, home_goals, away_goals, result, reported_winner
FROM {{latest_documents}}
WHERE is_sound
    AND result || coalesce(reported_winner, '') NOT IN ('HHOME_TEAM', 'AAWAY_TEAM', 'DDRAW')
