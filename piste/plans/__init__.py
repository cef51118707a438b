"""The jobs: silver builds, reports, fetch-log analysis and ingest."""
