SELECT check_name, found, (found > 0) = (check_name LIKE '%_empty') AS passed
FROM (VALUES
    ('matches_empty', (SELECT count(*) FROM raw_matches)),
    ('values_empty', (SELECT count(*) FROM raw_club_values)),
    ('stadiums_empty', (SELECT count(*) FROM raw_stadiums)),
    ('null_payloads', (SELECT count(*) - count(payload) FROM raw_matches)),
    ('null_team_names', (SELECT count(*) - count(raw_team_name) FROM raw_club_values)),
    ('na_clubs', (SELECT count(*) FROM raw_stadiums WHERE contains(lower(raw_wiki_club), 'n/a')))
) checks(check_name, found)
