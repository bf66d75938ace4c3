WITH grounds AS (SELECT * FROM {{latest_stadiums}} WHERE NOT is_refused)
SELECT * FROM {{auto_closed_grounds}}
