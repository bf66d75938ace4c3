WITH raw_matches AS {{rows_before_cut_off(raw_matches)}},
    raw_club_values AS {{rows_before_cut_off(raw_club_values)}},
    raw_stadiums AS {{rows_before_cut_off(raw_stadiums)}}
SELECT * FROM {{silver_teams}}
