SELECT competition, season_id, team, k.played AS known_played, k.total AS known_points,
    k.place AS known_position, r.played AS restated_played, r.total AS restated_points,
    r.place AS restated_position
FROM (
    WITH raw_matches AS {{rows_before_cut_off(raw_matches)}} SELECT * FROM {{tables_at_cut_off}}
) k
FULL JOIN {{tables_at_cut_off}} r USING (competition, season_id, team)
WHERE NOT coalesce(k.played = r.played AND k.total = r.total AND k.place = r.place, false)
