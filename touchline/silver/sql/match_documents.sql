SELECT id, competition, season_id, match_id, match_date, home_name, home_tla, away_name, away_tla,
    home_goals, away_goals
FROM {{typed_documents}}
