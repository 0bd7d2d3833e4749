"""End-to-end jobs: the report, dump ingestion, backfills and merges."""
