CASE WHEN regexp_full_match(trim(:argument, ' '), '[1-9][0-9]{3}') THEN trim(:argument, ' ') END
