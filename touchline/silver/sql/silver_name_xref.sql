SELECT source_name, source_system, canonical_name FROM {{first_seen_spellings}}
