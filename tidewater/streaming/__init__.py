"""Structured Streaming jobs: landing-file ingestion, enrichment and running counts."""
