SELECT * FROM (
    SELECT 'raw_matches' AS source_table, id, 'no_match_id' AS reason
    FROM {{typed_documents}} WHERE match_id IS NULL
    UNION ALL
    SELECT 'raw_matches', id, refusal FROM {{latest_documents}}
    UNION ALL
    SELECT 'raw_club_values', id, 'bad_season' FROM {{typed_values}} WHERE season_id IS NULL
    UNION ALL
    SELECT 'raw_club_values', id,
        CASE WHEN market_value_eur < 1 THEN 'bad_value'
             WHEN squad_size < 1 THEN 'bad_squad_size' END
    FROM {{latest_values}} WHERE market_value_eur IS NOT NULL
    UNION ALL
    SELECT 'raw_stadiums', id, 'no_stadium_name' FROM raw_stadiums WHERE raw_stadium_name IS NULL
    UNION ALL
    SELECT 'raw_stadiums', id, 'bad_capacity' FROM {{latest_stadiums}} WHERE is_refused
)
WHERE reason IS NOT NULL
