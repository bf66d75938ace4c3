"""Reports on the conformed data: standings over time, team form, stadiums and market values."""
