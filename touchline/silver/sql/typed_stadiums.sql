SELECT *, {{canonical(raw_wiki_club)}} AS team, raw_stadium_name AS stadium_name,
    try_cast(regexp_replace(raw_capacity, '[^0-9]', '', 'g') AS INT) AS capacity,
    coalesce(regexp_matches(raw_capacity, '[0-9]') AND capacity IS NULL, false)
        AS capacity_overflows,
    try_cast(regexp_replace(raw_opened, '[^0-9]', '', 'g')[:4] AS INT) AS opened_date,
    try_cast(regexp_replace(raw_closed, '[^0-9]', '', 'g')[:4] AS INT) AS closed_date
FROM raw_stadiums
