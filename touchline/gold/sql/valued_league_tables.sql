SELECT * FROM {{league_tables}} LEFT JOIN {{silver_market_values}} USING (season_id, team)
