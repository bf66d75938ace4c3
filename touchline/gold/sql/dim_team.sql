SELECT row_number() OVER (ORDER BY team_id) AS team_key, team_id, display_name, canonical_name
FROM {{silver_teams}}
