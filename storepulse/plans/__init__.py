"""Jobs that write tables: ingest, transform, serve, dashboard and the full
refresh."""
