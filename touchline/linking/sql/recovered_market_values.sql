WITH worth AS {{silver_market_values}}
SELECT resolved_name AS team, season_id, canonical_name AS filed_under, market_value_eur,
    squad_size, avg_player_age
FROM worth w JOIN {{team_alias_groups}} ON canonical_name = w.team AND feed_names = 1
WHERE NOT EXISTS (FROM worth own WHERE own.team = resolved_name AND own.season_id = w.season_id)
QUALIFY canonical_name = min(canonical_name) OVER (PARTITION BY resolved_name, season_id)
