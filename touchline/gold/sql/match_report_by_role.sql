WITH named AS {{silver_teams}}
SELECT match_id, competition, season_label, match_date::DATE AS date_key,
    dayname(match_date) AS day_name, home.display_name AS home_display_name,
    away.display_name AS away_display_name, home_goals, away_goals, stadium_name, capacity
FROM {{match_grounds}}
JOIN {{dim_season}} USING (season_id)
JOIN named home ON home.canonical_name = home_team
JOIN named away ON away.canonical_name = away_team
