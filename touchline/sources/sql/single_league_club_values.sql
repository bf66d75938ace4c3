WITH clubs AS (SELECT * FROM clubs WHERE domestic_competition_id = 'GB1')
SELECT * FROM {{club_values}}
