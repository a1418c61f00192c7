"""Pre-migration jobs: file ingestion, row routing and data quality profiling."""
