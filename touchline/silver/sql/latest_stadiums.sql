SELECT *, capacity_overflows OR coalesce(capacity = 0, false) AS is_refused
FROM {{typed_stadiums}}
WHERE stadium_name IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY team, stadium_name ORDER BY ingested_at DESC, id DESC) = 1
