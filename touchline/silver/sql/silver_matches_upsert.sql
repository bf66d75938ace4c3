WITH kept AS {{matches_at_cut_off}}, offered AS {{silver_matches}}
SELECT *, 'inserted' AS outcome FROM offered ANTI JOIN kept USING (match_id)
UNION ALL
SELECT *, 'unchanged' FROM kept ANTI JOIN offered USING (match_id)
UNION ALL
SELECT match_id, k.competition, k.season_id, k.match_date, k.home_team, k.away_team,
    o.home_goals, o.away_goals, o.result, o.match_slug,
    CASE WHEN k.home_goals = o.home_goals AND k.away_goals = o.away_goals
              AND k.match_slug IS NOT DISTINCT FROM o.match_slug
         THEN 'unchanged' ELSE 'updated' END
FROM kept k JOIN offered o USING (match_id)
