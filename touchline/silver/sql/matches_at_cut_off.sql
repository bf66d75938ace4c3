WITH raw_matches AS {{rows_before_cut_off(raw_matches)}}
SELECT * FROM {{silver_matches}}
