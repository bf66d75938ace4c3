"""Write jobs: ingest, the silver and gold loads, and the gated run that orchestrates them."""
