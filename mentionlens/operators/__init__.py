"""DataFrame-to-DataFrame steps: ingest, staging, star schema, reports, checks."""
