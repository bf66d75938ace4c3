SELECT team_a, team_b, count(*) AS meetings, count(*) FILTER (a > b) AS a_wins,
    count(*) FILTER (a = b) AS draws, count(*) FILTER (a < b) AS b_wins, sum(a)::BIGINT AS a_goals,
    sum(b)::BIGINT AS b_goals, last(match_id ORDER BY match_date, match_id) AS last_match_id
FROM (
    SELECT *, least(home_team, away_team) AS team_a, greatest(home_team, away_team) AS team_b,
        if(home_team < away_team, home_goals, away_goals) AS a,
        if(home_team < away_team, away_goals, home_goals) AS b
    FROM {{silver_matches}}
)
GROUP BY team_a, team_b
