"""Domain jobs: ingest, staging and mart models, reports, quality checks and loads."""
