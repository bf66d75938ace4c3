"""The conformed layer: typed, deduplicated and linked by canonical team names."""
