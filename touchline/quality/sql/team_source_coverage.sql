SELECT canonical_name, count(*) FILTER (source_system = 'api') AS api_spellings,
    count(*) FILTER (source_system = 'kaggle') AS kaggle_spellings,
    count(*) FILTER (source_system = 'wiki') AS wiki_spellings,
    coalesce(max(played), 0) AS matches_played
FROM {{silver_name_xref}}
LEFT JOIN (SELECT team, count(*) AS played FROM {{team_match_results}} GROUP BY team)
    ON team = canonical_name
GROUP BY canonical_name
HAVING count(DISTINCT source_system) < 3
