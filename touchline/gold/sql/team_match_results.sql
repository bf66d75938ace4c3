WITH played AS {{silver_matches}}, sides AS (
    SELECT match_id, 'home' AS side, competition, season_id, match_date, home_team AS team,
        away_team AS opponent, home_goals AS goals_for, away_goals AS goals_against
    FROM played
    UNION ALL
    SELECT match_id, 'away', competition, season_id, match_date, away_team, home_team, away_goals,
        home_goals
    FROM played
)
SELECT *, ['L', 'D', 'W'][sign(goals_for - goals_against) + 2] AS outcome,
    [0, 1, 3][sign(goals_for - goals_against) + 2] AS points
FROM sides
