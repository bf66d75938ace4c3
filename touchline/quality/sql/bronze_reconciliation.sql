WITH rejects AS {{silver_rejects}}, counts(source_table, bronze_rows, keys, loaded) AS (
    VALUES
    ('raw_matches', (SELECT count(*) FROM raw_matches),
        (SELECT count(*) FROM {{latest_documents}}), (SELECT count(*) FROM {{silver_matches}})),
    ('raw_club_values', (SELECT count(*) FROM raw_club_values),
        (SELECT count(*) FROM {{latest_values}}), (SELECT count(*) FROM {{silver_market_values}})),
    ('raw_stadiums', (SELECT count(*) FROM raw_stadiums),
        (SELECT count(*) FROM {{latest_stadiums}}),
        (SELECT count(*) FROM {{silver_stadium_history}}))
), fates AS (
    SELECT source_table, bronze_rows, keys, loaded, count(id) AS rejected,
        count(*) FILTER (reason IN ('no_match_id', 'no_stadium_name')
                         OR source_table = 'raw_club_values' AND reason = 'bad_season') AS keyless
    FROM counts LEFT JOIN rejects USING (source_table)
    GROUP BY source_table, bronze_rows, keys, loaded
)
SELECT source_table, bronze_rows, keyless, bronze_rows - keyless - keys AS superseded,
    keys - loaded - (rejected - keyless) AS skipped, rejected - keyless AS refused, loaded
FROM fates
