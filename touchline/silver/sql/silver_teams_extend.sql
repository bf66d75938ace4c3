SELECT canonical_name, coalesce(stored.display_name, offered.display_name) AS display_name,
    row_number() OVER (ORDER BY stored.team_id IS NULL, canonical_name) AS team_id,
    CASE WHEN stored.team_id IS NULL THEN 2 ELSE 1 END AS added_in
FROM {{silver_teams}} offered
LEFT JOIN {{teams_at_cut_off}} stored USING (canonical_name)
