SELECT * FROM {{typed_values}}
WHERE season_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY team, season_id ORDER BY ingested_at DESC, id DESC) = 1
