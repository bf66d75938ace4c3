year(try_cast(regexp_extract(:argument, '^\d{4}-\d\d-\d\d') AS DATE))
