WITH kept AS (
    WITH raw_club_values AS {{rows_before_cut_off(raw_club_values)}}
    SELECT * FROM {{silver_market_values}}
), offered AS {{silver_market_values}}
SELECT o.*,
    CASE WHEN k.team IS NULL THEN 'inserted'
         WHEN k.market_value_eur = o.market_value_eur
              AND k.squad_size IS NOT DISTINCT FROM o.squad_size
              AND k.avg_player_age IS NOT DISTINCT FROM o.avg_player_age THEN 'unchanged'
         ELSE 'updated' END AS outcome
FROM offered o LEFT JOIN kept k ON k.team = o.team AND k.season_id = o.season_id
UNION ALL
SELECT *, 'unchanged' FROM kept ANTI JOIN offered USING (team, season_id)
