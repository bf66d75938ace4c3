SELECT *, dense_rank() OVER (
    PARTITION BY competition, season_id ORDER BY total_points DESC, goal_difference DESC
)::INT AS league_position
FROM (
    SELECT competition, season_id, team, count(*) AS matches_played,
        count(*) FILTER (outcome = 'W') AS wins, count(*) FILTER (outcome = 'D') AS draws,
        count(*) FILTER (outcome = 'L') AS losses, sum(r.goals_for)::BIGINT AS goals_for,
        sum(r.goals_against)::BIGINT AS goals_against,
        sum(r.goals_for - r.goals_against)::BIGINT AS goal_difference,
        sum(points)::BIGINT AS total_points
    FROM {{team_match_results}} r
    GROUP BY competition, season_id, team
)
