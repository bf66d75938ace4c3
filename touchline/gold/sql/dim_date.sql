SELECT d::DATE AS date_key, year(d)::INT AS year, month(d)::INT AS month, day(d)::INT AS day,
    monthname(d) AS month_name, dayname(d) AS day_name, dayofweek(d)::INT AS day_of_week,
    isodow(d) > 5 AS is_weekend, week(d)::INT AS week_number, quarter(d)::INT AS quarter
FROM (
    SELECT unnest(generate_series(min(match_date)::DATE, max(match_date)::DATE, INTERVAL 1 DAY))
        AS d
    FROM {{silver_matches}}
)
