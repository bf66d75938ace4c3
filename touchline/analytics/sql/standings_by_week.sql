WITH sides AS (
    SELECT *, date_trunc('week', match_date)::DATE AS played_in FROM {{team_match_results}}
), totals AS (
    SELECT competition, season_id, week_start, team, count(*) AS matches_played,
        sum(goals_for - goals_against)::BIGINT AS goal_difference,
        sum(points)::BIGINT AS total_points
    FROM sides
    JOIN (SELECT DISTINCT competition, season_id, played_in AS week_start FROM sides)
        USING (competition, season_id)
    WHERE played_in <= week_start
    GROUP BY competition, season_id, week_start, team
)
SELECT *, dense_rank() OVER (
    PARTITION BY competition, season_id, week_start
    ORDER BY total_points DESC, goal_difference DESC
)::INT AS league_position
FROM totals
