WITH RECURSIVE listed AS (
    SELECT {{canonical(alias_name)}} AS a, {{canonical(target_name)}} AS b
    FROM team_aliases WHERE alias_name IS NOT NULL AND target_name IS NOT NULL
), links AS (
    SELECT unnest([a, b]) AS a, unnest([b, a]) AS b FROM listed
), reached AS (
    SELECT DISTINCT a AS origin, a AS member FROM links
    UNION
    SELECT origin, b FROM reached JOIN links ON a = member
)
SELECT origin AS canonical_name, coalesce(min(feed_name), min(member)) AS resolved_name,
    count(*) AS group_size, count(feed_name) AS feed_names
FROM reached
LEFT JOIN (SELECT DISTINCT unnest([home_team, away_team]) AS feed_name FROM {{typed_documents}})
    ON feed_name = member
GROUP BY origin
