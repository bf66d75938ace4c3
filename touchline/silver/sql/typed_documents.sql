WITH texts AS (
    SELECT *, json_extract_string(CASE WHEN json_valid(payload) THEN payload END, [
        '$.id', '$.utcDate', '$.homeTeam.name', '$.homeTeam.tla', '$.awayTeam.name',
        '$.awayTeam.tla', '$.score.fullTime.home', '$.score.fullTime.away', '$.score.winner'
    ]) AS field
    FROM raw_matches
), typed AS (
    SELECT id, run_id, {{utc(ingested_at)}} AS ingested_at, competition,
        {{readable_season(season)}} AS season_id,
        CASE WHEN field[1] ~ '^-?[0-9]+$' THEN try_cast(field[1] AS BIGINT) END AS match_id,
        CASE WHEN field[2] ~ '^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)$'
             THEN make_timestamp(epoch_us(try_cast(field[2] AS TIMESTAMPTZ))) END AS match_date,
        field[3] AS home_name, field[4] AS home_tla, field[5] AS away_name, field[6] AS away_tla,
        CASE WHEN field[7] ~ '^-?[0-9]+$' THEN try_cast(field[7] AS INT) END AS home_goals,
        CASE WHEN field[8] ~ '^-?[0-9]+$' THEN try_cast(field[8] AS INT) END AS away_goals,
        field[9] AS reported_winner
    FROM texts
)
SELECT *, {{canonical(home_name)}} AS home_team, {{canonical(away_name)}} AS away_team,
    CASE WHEN home_goals > away_goals THEN 'H' WHEN home_goals < away_goals THEN 'A' ELSE 'D' END
        AS result,
    strftime(match_date, '%Y-%m-%d') || '_' || home_tla || '_' || away_tla AS match_slug,
    coalesce(season_id IS NOT NULL AND match_date IS NOT NULL AND home_team != away_team
             AND home_goals >= 0 AND away_goals >= 0, false) AS is_sound
FROM typed
