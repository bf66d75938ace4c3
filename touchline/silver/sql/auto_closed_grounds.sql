SELECT team, stadium_name, capacity, opened_date,
    CASE WHEN auto_closed THEN next_opening ELSE closed_date END AS closed_date, auto_closed
FROM (
    SELECT g.team, g.stadium_name, g.capacity, g.opened_date, g.closed_date,
        min(n.opened_date) AS next_opening,
        g.closed_date IS NULL AND bool_or(n.team IS NOT NULL AND n.closed_date IS NULL)
            AS auto_closed
    FROM grounds g
    LEFT JOIN grounds n ON n.team = g.team AND n.opened_date > g.opened_date
    GROUP BY g.team, g.stadium_name, g.capacity, g.opened_date, g.closed_date
)
