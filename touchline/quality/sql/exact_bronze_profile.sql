SELECT if(run_id IS NULL, 'all', 'run') AS scope, coalesce(run_id, '') AS run_id,
    count(*) // 2 AS row_count, count(DISTINCT match_id) AS matches, count(DISTINCT team) AS teams
FROM (SELECT run_id, match_id, unnest([home_team, away_team]) AS team FROM {{typed_documents}}) d
GROUP BY ROLLUP (d.run_id)
