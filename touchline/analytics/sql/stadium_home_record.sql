SELECT team_name, g.stadium_name, capacity, is_current, count(match_id) AS matches,
    count(*) FILTER (result = 'H') AS home_wins, coalesce(sum(total_goals), 0)::BIGINT AS goals,
    min(date_key) AS first_date, max(date_key) AS last_date
FROM {{dim_stadium}} g LEFT JOIN {{fct_match}} USING (stadium_key)
GROUP BY team_name, g.stadium_name, capacity, is_current
