"""Jobs that chain the operators: reports, the monthly pipeline and incremental ingest."""
