"""Read data from the three sources and convert it into bronze rows."""
