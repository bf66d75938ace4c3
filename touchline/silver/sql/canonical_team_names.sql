SELECT club_id, club_name, {{canonical(club_name)}} AS canonical_name FROM clubs
