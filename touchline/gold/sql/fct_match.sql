WITH keyed_teams AS {{dim_team}}
SELECT row_number() OVER (ORDER BY match_date, match_id) AS match_key, match_id, competition,
    season_key, m.season_id, match_date::DATE AS date_key, home.team_key AS home_team_key,
    away.team_key AS away_team_key, home_team, away_team, stadium_key, m.stadium_name, home_goals,
    away_goals, home_goals::BIGINT + away_goals AS total_goals, result, match_slug,
    [3, 1, 0][strpos('HDA', result)] AS home_points, [3, 1, 0][strpos('ADH', result)] AS away_points
FROM {{match_grounds}} m
JOIN {{dim_season}} s ON s.season_id = m.season_id
JOIN keyed_teams home ON home.canonical_name = home_team
JOIN keyed_teams away ON away.canonical_name = away_team
LEFT JOIN {{dim_stadium}} g ON g.team_name = home.display_name AND g.stadium_name = m.stadium_name
