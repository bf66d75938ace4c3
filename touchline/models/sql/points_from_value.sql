SELECT competition, count(*) AS team_seasons, regr_slope(y, x) AS slope,
    regr_intercept(y, x) AS intercept,
    CASE WHEN min(y) < max(y) THEN regr_r2(y, x) END AS r_squared
FROM (
    SELECT *, ln(market_value_eur) AS x, total_points / matches_played AS y
    FROM {{valued_league_tables}}
    WHERE matches_played >= 10 AND market_value_eur IS NOT NULL
)
GROUP BY competition
HAVING count(*) >= 3 AND count(DISTINCT market_value_eur) >= 2
