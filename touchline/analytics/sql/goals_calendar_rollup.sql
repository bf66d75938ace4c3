SELECT depth::INT AS depth, if(depth > 0, m.competition, 'ALL') AS competition,
    if(depth > 1, printf('%s/%02d', season_id, (season_id::INT + 1) % 100), 'ALL') AS season_label,
    if(depth > 2, monthname(match_date), 'ALL') AS month_name,
    if(depth > 3, dayname(match_date), 'ALL') AS day_name,
    count(*) AS matches, count(*) FILTER (result = 'H') AS home_wins,
    count(*) FILTER (result = 'D') AS draws, count(*) FILTER (result = 'A') AS away_wins,
    sum(home_goals::BIGINT + away_goals)::BIGINT AS goals,
    avg(home_goals::BIGINT + away_goals) AS goals_per_match
FROM (SELECT *, unnest(range(5)) AS depth FROM {{silver_matches}}) m
GROUP BY 1, 2, 3, 4, 5
