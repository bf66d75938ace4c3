WITH states AS (
    SELECT *, to_json((match_date, home_team, away_team, home_goals, away_goals))::VARCHAR AS state
    FROM {{typed_documents}} WHERE match_id IS NOT NULL
), starts AS (
    SELECT *, row_number() OVER history AS place, count(*) OVER (PARTITION BY match_id) AS total
    FROM states
    WINDOW history AS (PARTITION BY match_id ORDER BY ingested_at, id)
    QUALIFY state IS DISTINCT FROM lag(state) OVER history
)
SELECT match_id, (row_number() OVER versions)::INT AS version_no, match_date, home_team, away_team,
    home_goals, away_goals, run_id, ingested_at AS valid_from,
    lead(ingested_at) OVER versions AS valid_to,
    coalesce(lead(place) OVER versions, total + 1) - place AS deliveries
FROM starts
WINDOW versions AS (PARTITION BY match_id ORDER BY place)
