SELECT *, {{canonical(raw_team_name)}} AS team, {{readable_season(season)}} AS season_id
FROM raw_club_values
