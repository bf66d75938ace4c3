WITH home_seasons AS (
    SELECT competition, home_team AS team, season_id, stadium_name, capacity,
        avg([3, 1, 0][strpos('HDA', result)]) AS points
    FROM {{match_grounds}}
    GROUP BY competition, home_team, season_id, stadium_name, capacity
)
SELECT competition, team, l.season_id, e.stadium_name AS old_stadium, l.stadium_name AS new_stadium,
    l.capacity - e.capacity AS capacity_change, e.points AS points_before, l.points AS points_after
FROM home_seasons l JOIN home_seasons e USING (competition, team)
WHERE e.season_id::INT = l.season_id::INT - 1 AND e.stadium_name != l.stadium_name
