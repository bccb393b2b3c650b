"""End-to-end jobs: ingestion runs, dimension rebuilds, fact loads and the daily flow."""
