SELECT competition, date_trunc('week', ingested_at)::DATE AS week_start, count(*) AS documents,
    count(*) FILTER (is_unreadable) AS unreadable,
    count(*) FILTER (NOT is_unreadable AND home_goals IS NULL) AS unplayed,
    count(*) FILTER (ingested_at > match_date + INTERVAL 336 HOURS) AS delayed,
    20 * count(*) FILTER (is_unreadable) > count(*) AS alert
FROM (
    SELECT *, match_id IS NULL OR season_id IS NULL OR match_date IS NULL OR home_name IS NULL
        OR away_name IS NULL AS is_unreadable
    FROM {{typed_documents}}
)
GROUP BY 1, 2
