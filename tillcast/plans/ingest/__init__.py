"""Jobs that ingest and validate raw files and tables, and write the inputs for downstream jobs."""
