WITH old_teams AS (SELECT canonical_name FROM {{teams_at_cut_off}}), old_seasons AS (
    WITH raw_matches AS {{rows_before_cut_off(raw_matches)}},
        raw_club_values AS {{rows_before_cut_off(raw_club_values)}}
    SELECT season_id FROM {{silver_seasons}}
), old_days AS (
    WITH raw_matches AS {{rows_before_cut_off(raw_matches)}}
    SELECT date_key FROM {{dim_date}}
), flagged AS (
    SELECT match_id, home_team NOT IN (FROM old_teams) AS home_missing,
        away_team NOT IN (FROM old_teams) AS away_missing,
        season_id NOT IN (FROM old_seasons) AS season_missing,
        match_date::DATE NOT IN (FROM old_days) AS date_missing
    FROM {{silver_matches}}
)
SELECT * FROM flagged WHERE home_missing OR away_missing OR season_missing OR date_missing
