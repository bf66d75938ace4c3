WITH later AS {{valued_league_tables}},
    earlier AS (SELECT * REPLACE ((season_id::INT + 1)::VARCHAR AS season_id) FROM later)
SELECT competition, season_id, team,
    CASE WHEN e.wins IS NULL THEN 'joined' WHEN l.wins IS NULL THEN 'left' ELSE 'stayed' END
        AS status,
    l.total_points - e.total_points AS points_change,
    l.league_position - e.league_position AS position_change,
    l.market_value_eur - e.market_value_eur AS value_change
FROM later l FULL JOIN earlier e USING (competition, season_id, team)
WHERE (competition, season_id) IN (
    SELECT competition, season_id FROM later INTERSECT SELECT competition, season_id FROM earlier)
