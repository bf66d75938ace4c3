SELECT *, dense_rank() OVER (
    PARTITION BY competition, season_id ORDER BY total DESC, margin DESC
)::INT AS place
FROM (
    SELECT competition, season_id, team, count(*) AS played, sum(points)::BIGINT AS total,
        sum(goals_for - goals_against) AS margin
    FROM {{team_match_results}}
    WHERE {{before_cut_off(match_date)}}
    GROUP BY competition, season_id, team
)
