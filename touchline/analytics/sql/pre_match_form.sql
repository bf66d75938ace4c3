WITH sides AS {{team_match_results}}, recent AS (
    SELECT s.match_id, s.side, s.team, s.season_id, e.points,
        e.goals_for - e.goals_against AS margin
    FROM sides s
    LEFT JOIN sides e
        ON e.competition = s.competition AND e.team = s.team AND e.match_date < s.match_date
    QUALIFY row_number() OVER (
        PARTITION BY s.match_id, s.side ORDER BY e.match_date DESC, e.match_id DESC) <= 5
), form AS (
    SELECT match_id, side, count(points)::INT AS played, coalesce(sum(points), 0)::INT AS total,
        coalesce(sum(margin), 0)::BIGINT AS difference, max(v.market_value_eur) AS worth
    FROM recent r
    LEFT JOIN {{silver_market_values}} v
        ON v.team = r.team AND v.season_id::INT = r.season_id::INT - 1
    GROUP BY match_id, side
)
SELECT m.match_id, h.played AS home_matches, h.total AS home_points,
    h.difference AS home_goal_difference, a.played AS away_matches, a.total AS away_points,
    a.difference AS away_goal_difference, h.worth AS home_previous_value,
    a.worth AS away_previous_value, result
FROM {{silver_matches}} m
JOIN form h ON h.match_id = m.match_id AND h.side = 'home'
JOIN form a ON a.match_id = m.match_id AND a.side = 'away'
