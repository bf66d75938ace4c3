WITH kept AS (
    WITH raw_stadiums AS {{rows_before_cut_off(raw_stadiums)}}
    SELECT * EXCLUDE (auto_closed) FROM {{silver_stadium_history}}
), offered AS (
    SELECT team, stadium_name, capacity, opened_date, closed_date
    FROM {{latest_stadiums}} WHERE NOT is_refused
), grounds AS (
    SELECT * FROM offered
    UNION ALL SELECT * FROM kept ANTI JOIN offered USING (team, stadium_name)
)
SELECT m.* EXCLUDE (auto_closed),
    CASE WHEN k.team IS NULL THEN 'inserted'
         WHEN k.capacity IS NOT DISTINCT FROM m.capacity
              AND k.opened_date IS NOT DISTINCT FROM m.opened_date
              AND k.closed_date IS NOT DISTINCT FROM m.closed_date THEN 'unchanged'
         ELSE 'updated' END AS outcome
FROM {{auto_closed_grounds}} m
LEFT JOIN kept k ON k.team = m.team AND k.stadium_name = m.stadium_name
