WITH squads AS (
    SELECT season_id::INT AS start_year, club_id, player_id,
        coalesce(market_value_in_eur, 0) AS worth
    FROM {{season_player_valuations}}
)
SELECT start_year::VARCHAR AS season_id, club_id, count(l.worth + e.worth) AS kept,
    count(*) - count(e.worth) AS arrived, count(*) - count(l.worth) AS departed,
    coalesce(sum(l.worth) FILTER (e.worth IS NULL), 0)::BIGINT AS arrived_value,
    coalesce(sum(e.worth) FILTER (l.worth IS NULL), 0)::BIGINT AS departed_value,
    coalesce(sum(l.worth - e.worth), 0)::BIGINT AS revaluation
FROM squads l
FULL JOIN (SELECT * REPLACE (start_year + 1 AS start_year) FROM squads) e
    USING (start_year, club_id, player_id)
WHERE start_year IN (2024, 2025)
GROUP BY start_year, club_id
