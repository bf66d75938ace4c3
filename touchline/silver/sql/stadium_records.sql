SELECT id, team, stadium_name, capacity, capacity_overflows, opened_date, closed_date
FROM {{typed_stadiums}}
