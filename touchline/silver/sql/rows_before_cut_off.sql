SELECT * FROM :argument WHERE {{before_cut_off(ingested_at)}}
