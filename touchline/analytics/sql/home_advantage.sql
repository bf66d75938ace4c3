WITH sides AS {{team_match_results}}, leagues AS (
    SELECT competition, season_id,
        avg(points) FILTER (side = 'home') - avg(points) FILTER (side = 'away') AS league_advantage
    FROM sides GROUP BY competition, season_id
)
SELECT competition, season_id, team, count(*) FILTER (side = 'home') AS home_played,
    coalesce(sum(points) FILTER (side = 'home'), 0)::BIGINT AS home_points,
    count(*) FILTER (side = 'away') AS away_played,
    coalesce(sum(points) FILTER (side = 'away'), 0)::BIGINT AS away_points,
    avg(points) FILTER (side = 'home') - avg(points) FILTER (side = 'away') AS advantage,
    league_advantage
FROM sides JOIN leagues USING (competition, season_id)
GROUP BY competition, season_id, team, league_advantage
