SELECT row_number() OVER (ORDER BY season_id) AS season_key, *,
    printf('%d/%02d', start_year, end_year % 100) AS season_label
FROM {{silver_seasons}}
