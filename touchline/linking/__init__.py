"""Entity resolution for team names that canonicalization alone does not match."""
