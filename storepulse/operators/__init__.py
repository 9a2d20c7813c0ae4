"""DataFrame-in, DataFrame-out jobs: cleaning, preparation, KPIs, boards,
ingest selection, audits, review versions and enrichment."""
