trim(regexp_replace(regexp_replace(replace(replace(lower(:argument), '.', ''), '&', 'and'),
    '^afc | afc$| fc$', '', 'g'), '[ \t\n\v\f\r]+', ' ', 'g'), ' ')
